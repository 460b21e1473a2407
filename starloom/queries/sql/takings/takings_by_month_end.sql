SELECT last_day_of_quarter, last_day_of_month, ${takings}
FROM (${described_payments}) GROUP BY ALL
