SELECT week_of_year_iso, week_of_year, day_of_week, ${takings}
FROM (${described_payments}) GROUP BY ALL
