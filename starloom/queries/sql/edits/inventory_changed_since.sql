SELECT *, rank() OVER (ORDER BY last_update DESC) AS position
FROM inventory
WHERE last_update >= TIMESTAMP '2022-08-06'
