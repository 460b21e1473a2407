SELECT table_name, watermark AS watermark_before,
       if(logged, greatest(watermark, TIMESTAMP '2023-01-03'), watermark) AS watermark_after,
       log_rows + logged::INT AS log_rows
FROM (SELECT *, table_name IN ('staging.inventory', 'staging.staff') AS logged FROM (${watermarks}))
