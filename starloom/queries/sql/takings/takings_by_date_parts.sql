SELECT year_actual, quarter_actual, month_actual, day_of_month, day_of_year, ${takings}
FROM (${described_payments}) GROUP BY ALL
