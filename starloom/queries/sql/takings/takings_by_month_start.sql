SELECT first_day_of_quarter, first_day_of_month, ${takings}
FROM (${described_payments}) GROUP BY ALL
