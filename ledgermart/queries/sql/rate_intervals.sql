SELECT *, ifnull(data_actual_end_date, DATE '2999-12-31') AS last_day FROM md_exchange_rate_d
