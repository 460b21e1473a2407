WITH version AS (${versions}),
pair AS (
    SELECT later.*, earlier.version_no AS other_no, earlier.starts AS other_starts,
           earlier.ends AS other_ends
    FROM version AS later JOIN version AS earlier USING (dimension, natural_id)
    WHERE earlier.version_no < later.version_no
)
SELECT dimension, natural_id, version_no, 'empty' AS finding FROM version WHERE starts = ends
UNION
SELECT dimension, natural_id, version_no, 'inverted' FROM version WHERE starts > ends
UNION
SELECT dimension, natural_id, version_no, 'active_but_ended'
FROM version WHERE is_active AND ends <> TIMESTAMP '9999-01-01'
UNION
SELECT dimension, natural_id, version_no, 'gap'
FROM pair WHERE other_no = version_no - 1 AND starts > other_ends
UNION
SELECT dimension, natural_id, version_no, 'overlap'
FROM pair WHERE greatest(starts, other_starts) < least(ends, other_ends)
