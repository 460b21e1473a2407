SELECT epoch, ${takings}
FROM (${described_payments}) GROUP BY ALL
