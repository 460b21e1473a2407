WITH sold AS (
    SELECT payment_date::DATE AS date_actual, sum(amount) AS amount
    FROM (${history_payment_facts}) GROUP BY ALL
), series AS (
    SELECT date_actual, coalesce(amount, 0)::DECIMAL(18, 2) AS amount
    FROM (${calendar_days}) LEFT JOIN sold USING (date_actual)
    WHERE date_actual BETWEEN (SELECT min(date_actual) FROM sold)
                          AND (SELECT max(date_actual) FROM sold)
)
SELECT day.date_actual, day.amount,
       (sum(past.amount) FILTER (day.date_actual - past.date_actual < 7))::DECIMAL(18, 2)
           AS week_amount,
       (sum(past.amount) FILTER (last_day(past.date_actual) = last_day(day.date_actual)))
           ::DECIMAL(18, 2) AS month_to_date,
       max(past.amount) FILTER (day.date_actual - past.date_actual = 364) AS year_ago_amount
FROM series AS day JOIN series AS past ON past.date_actual <= day.date_actual
GROUP BY day.date_actual, day.amount
