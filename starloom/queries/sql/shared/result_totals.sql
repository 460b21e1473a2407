SELECT table_name, row_count, amount::DECIMAL(18, 2) AS amount
FROM (SELECT 'core.dim_inventory' AS table_name, count(*) AS row_count, NULL AS amount
      FROM (${copy_versions})
      UNION ALL SELECT 'core.dim_staff', count(*), NULL FROM (${employee_versions})
      UNION ALL SELECT 'core.fact_payment', count(*), sum(amount) FROM (${fact_payment_pit})
      UNION ALL SELECT 'core.fact_rental', count(*), sum(amount) FROM (${fact_rental_pit})
      UNION ALL SELECT 'report.sales_date', count(*), sum(amount) FROM (${sales_by_date})
      UNION ALL SELECT 'report.sales_film', count(*), sum(amount) FROM (${sales_by_film}))
