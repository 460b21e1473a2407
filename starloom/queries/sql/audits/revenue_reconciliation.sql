WITH sent AS (
    SELECT payment_id, amount, date_trunc('month', payment_date)::DATE AS month_start,
           count(*) AS sent
    FROM payment GROUP BY ALL
), compared AS (
    SELECT sent.*, coalesce(facts, 0) AS kept, if(kept = 0, sent, 0) AS lost,
           greatest(kept - sent, 0) AS extra
    FROM sent
    LEFT JOIN (SELECT payment_id, count(*) AS facts FROM (${fact_payment_pit}) GROUP BY payment_id)
    USING (payment_id)
)
SELECT month_start,
       sum(sent)::BIGINT AS source_rows, sum(sent * amount)::DECIMAL(18, 2) AS source_amount,
       sum(lost)::BIGINT AS dropped_rows, sum(lost * amount)::DECIMAL(18, 2) AS dropped_amount,
       sum(extra)::BIGINT AS extra_rows, sum(extra * amount)::DECIMAL(18, 2) AS extra_amount,
       sum(kept)::BIGINT AS fact_rows, sum(kept * amount)::DECIMAL(18, 2) AS fact_amount
FROM compared
GROUP BY month_start
