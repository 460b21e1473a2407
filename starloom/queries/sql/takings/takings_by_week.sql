SELECT first_day_of_week, last_day_of_week, ${takings}
FROM (${described_payments}) GROUP BY ALL
