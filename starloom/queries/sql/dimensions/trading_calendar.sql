-- Period bounds and positions are found by grouping days, with a margin of a year on either side.
WITH span AS (
    SELECT min(time)::DATE AS first_day, max(time)::DATE AS last_day
    FROM (SELECT payment_date AS time FROM payment
          UNION ALL SELECT unnest([rental_date, return_date]) FROM rental)
), day AS (
    SELECT unnest(range(first_day - 366, last_day + 367, INTERVAL 1 DAY))::DATE AS date_actual, *
    FROM span
)
SELECT strftime(date_actual, '%Y%m%d')::INT AS date_dim_pk,
       date_actual,
       epoch_ms(date_actual) // 1000 AS epoch,
       day(date_actual)
           || if(day(date_actual) BETWEEN 11 AND 13, 'th',
                 coalesce(['st', 'nd', 'rd'][day(date_actual) % 10], 'th')) AS day_suffix,
       ['Понедельник', 'Вторник', 'Среда', 'Четверг', 'Пятница', 'Суббота',
        'Воскресенье'][isodow(date_actual)] AS day_name,
       strftime(date_actual, '%u')::INT AS day_of_week,
       (row_number() OVER (in_month ORDER BY date_actual))::INT AS day_of_month,
       (row_number() OVER (in_quarter ORDER BY date_actual))::INT AS day_of_quarter,
       (row_number() OVER (in_year ORDER BY date_actual))::INT AS day_of_year,
       ceil(day(date_actual) / 7)::INT AS week_of_month,
       strftime(date_actual, '%V')::INT AS week_of_year,
       strftime(date_actual, '%G-W%V-%u') AS week_of_year_iso,
       month(date_actual)::INT AS month_actual,
       ${month_name} AS month_name,
       strftime(date_actual, '%b') AS month_name_abbreviated,
       quarter(date_actual)::INT AS quarter_actual,
       ['First', 'Second', 'Third', 'Fourth'][quarter(date_actual)] AS quarter_name,
       year(date_actual)::INT AS year_actual,
       min(date_actual) OVER in_week AS first_day_of_week,
       max(date_actual) OVER in_week AS last_day_of_week,
       min(date_actual) OVER in_month AS first_day_of_month,
       max(date_actual) OVER in_month AS last_day_of_month,
       min(date_actual) OVER in_quarter AS first_day_of_quarter,
       max(date_actual) OVER in_quarter AS last_day_of_quarter,
       min(date_actual) OVER in_year AS first_day_of_year,
       max(date_actual) OVER in_year AS last_day_of_year,
       strftime(date_actual, '%m%Y') AS mmyyyy,
       strftime(date_actual, '%m%d%Y') AS mmddyyyy,
       dayname(date_actual) LIKE 'S%' AS weekend_indr
FROM day
WINDOW in_week AS (PARTITION BY yearweek(date_actual)),
       in_month AS (PARTITION BY year(date_actual), month(date_actual)),
       in_quarter AS (PARTITION BY year(date_actual), quarter(date_actual)),
       in_year AS (PARTITION BY year(date_actual))
QUALIFY date_actual BETWEEN first_day AND last_day
