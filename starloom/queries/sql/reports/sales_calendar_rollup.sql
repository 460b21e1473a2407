SELECT grain, period_label, count(*) AS fact_count, sum(amount)::DECIMAL(18, 2) AS amount,
       sum(if(isodow(payment_date) > 5, amount, 0))::DECIMAL(18, 2) AS weekend_amount
FROM (SELECT amount, payment_date,
             unnest(['week', 'month', 'quarter', 'year', 'all']) AS grain,
             unnest([strftime(payment_date, '%G-W%V'), strftime(payment_date, '%Y-%m'),
                     year(payment_date) || '-Q' || quarter(payment_date),
                     strftime(payment_date, '%Y'), 'all']) AS period_label
      FROM (${upsert_payment_facts}))
GROUP BY grain, period_label
