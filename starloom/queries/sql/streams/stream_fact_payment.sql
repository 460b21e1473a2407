${fact_payment_pit}
