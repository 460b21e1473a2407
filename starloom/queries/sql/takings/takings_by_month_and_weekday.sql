SELECT month_name, day_name, ${takings}
FROM (${described_payments}) GROUP BY ALL
