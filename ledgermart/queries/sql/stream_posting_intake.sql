SELECT delivery::DATE AS delivered_on, ifnull(bad_column, 'accepted') AS outcome, count(*) AS row_count,
       sum(ifnull(v[5]::DECIMAL(23, 8), 0)) FILTER (bad_column IS NULL) AS debet_amount,
       sum(ifnull(v[4]::DECIMAL(23, 8), 0)) FILTER (bad_column IS NULL) AS credit_amount
FROM {typed_records}
WHERE source = 'dated' AND feed = 'ft_posting_f'
GROUP BY ALL
