-- All columns but the surrogate key, whose values are free.
WITH applied AS (${copy_deltas})
FROM (${type1_members})
