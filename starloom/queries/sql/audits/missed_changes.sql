WITH later AS (${states}),
earlier AS (SELECT * REPLACE (load_no + 1 AS load_no) FROM later)
SELECT dimension AS table_name, load_no, natural_id,
       CASE WHEN later.content IS NULL THEN 'vanished'
            WHEN later.extracted THEN NULL
            WHEN earlier.content IS NULL THEN 'appeared'
            WHEN earlier.content IS DISTINCT FROM later.content THEN 'changed'
       END AS kind
FROM earlier FULL JOIN later USING (dimension, load_no, natural_id)
SEMI JOIN (${loads}) USING (dimension, load_no)
WHERE load_no > 1 AND kind IS NOT NULL
