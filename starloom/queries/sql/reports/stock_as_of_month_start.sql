SELECT range::DATE AS month_start, rating,
       count(DISTINCT inventory_id) AS copy_count, count(DISTINCT film_id) AS film_count
FROM range(DATE '2021-01-01', DATE '2023-01-01', INTERVAL 1 MONTH)
JOIN (${copy_versions}) ON range BETWEEN starts AND ends
GROUP BY ALL
