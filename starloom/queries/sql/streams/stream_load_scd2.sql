-- A last load with empty sources changes nothing, so it shows what the snapshots alone leave.
WITH inventory AS (SELECT * EXCLUDE (snapshot_ts) FROM inventory_snapshot WHERE false),
     staff AS (SELECT * EXCLUDE (snapshot_ts) FROM staff_snapshot WHERE false)
SELECT table_name, label, count(*) AS row_count, sum(amount)::DECIMAL(18, 2) AS amount
FROM (
    SELECT 'report.sales_date' AS table_name, date_title AS label, amount FROM (${sales_by_date})
    UNION ALL
    SELECT 'report.sales_film', film_title, amount FROM (${sales_by_film})
    UNION ALL
    SELECT 'core.fact_payment', strftime(payment_date, '%Y-%m'), amount
    FROM (${history_payment_facts})
    UNION ALL
    SELECT 'core.fact_rental', strftime(strptime(rental_date_fk::TEXT, '%Y%m%d'), '%Y-%m'), amount
    FROM (${fact_rental_pit})
    UNION ALL
    SELECT 'core.dim_' || dimension, if(is_active, 'active', 'inactive'), NULL FROM (${versions})
)
GROUP BY table_name, label
