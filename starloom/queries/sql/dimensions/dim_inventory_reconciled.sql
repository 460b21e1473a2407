WITH version AS (${copy_versions}),
wrong AS (
    SELECT inventory_id, live.film_id
    FROM (FROM inventory WHERE deleted IS NULL) AS live
    FULL JOIN (FROM version WHERE is_active AND ends = TIMESTAMP '9999-01-01') AS open
    USING (inventory_id)
    WHERE live.film_id IS DISTINCT FROM open.film_id
)
SELECT inventory_id, version_no, film_id, title, effective_date_from,
       if(is_active AND is_wrong, '2023-01-03 00:00:00.000000', effective_date_to)
           AS effective_date_to,
       is_active AND NOT is_wrong AS is_active
FROM (SELECT *, inventory_id IN (SELECT inventory_id FROM wrong) AS is_wrong FROM version)
UNION ALL
SELECT inventory_id, coalesce(versions, 0) + 1, film_id, title,
       if(versions IS NULL, '1900-01-01', '2023-01-03') || ' 00:00:00.000000',
       '9999-01-01 00:00:00.000000', true
FROM wrong
JOIN film USING (film_id)
LEFT JOIN (SELECT inventory_id, max(version_no) AS versions FROM version GROUP BY inventory_id)
USING (inventory_id)
