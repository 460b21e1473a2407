SELECT first_day_of_year, last_day_of_year, ${takings}
FROM (${described_payments}) GROUP BY ALL
