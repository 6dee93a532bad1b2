SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS postings,
       count(*) FILTER (oper_date < received_at::DATE) AS late,
       count(*) FILTER (oper_date > received_at::DATE) AS early,
       count(*) FILTER (last_day(oper_date) < received_at::DATE) AS past_month,
       max(received_at::DATE - oper_date) AS max_lag_days, min(oper_date) AS oldest_oper_date
FROM ft_posting_f
GROUP BY ALL
