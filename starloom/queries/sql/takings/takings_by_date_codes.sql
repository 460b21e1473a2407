SELECT date_dim_pk, mmddyyyy, mmyyyy, month_name_abbreviated, ${takings}
FROM (${described_payments}) GROUP BY ALL
