SELECT DISTINCT * FROM (${stage_payment})
