SELECT range::DATE AS date_actual
FROM range(DATE '2007-01-01', DATE '2022-12-31', INTERVAL 1 DAY)
