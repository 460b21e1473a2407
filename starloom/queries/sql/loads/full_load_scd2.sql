SELECT 'sales_date' AS mart, date_title AS title, date_sort, amount FROM (${sales_by_date})
UNION ALL
SELECT 'sales_film', film_title, NULL, amount FROM (${sales_by_film})
