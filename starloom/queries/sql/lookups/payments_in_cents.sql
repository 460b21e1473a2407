SELECT payment_id::TEXT AS voucher, (amount * 100)::BIGINT AS cents, payment_date::DATE AS booked_on
FROM payment
