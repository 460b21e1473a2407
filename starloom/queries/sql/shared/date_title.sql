format('{} {} {}', day(date_actual), ${month_name}, year(date_actual))
