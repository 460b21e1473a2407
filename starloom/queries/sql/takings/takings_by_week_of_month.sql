SELECT week_of_month, ${takings}
FROM (${described_payments}) GROUP BY ALL
