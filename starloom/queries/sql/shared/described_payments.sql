SELECT amount, day.*
FROM payment JOIN (${trading_calendar}) AS day ON date_actual = payment_date::DATE
