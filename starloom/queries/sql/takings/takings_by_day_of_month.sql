SELECT day_of_month, day_suffix, ${takings}
FROM (${described_payments}) GROUP BY ALL
