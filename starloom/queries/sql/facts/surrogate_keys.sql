SELECT row_number() OVER (ORDER BY batch_no, payment_id) AS payment_pk, payment_id, batch_no
FROM (SELECT payment_id, if(last_update < TIMESTAMP '2022-08-01', 1, 2) AS batch_no FROM payment)
