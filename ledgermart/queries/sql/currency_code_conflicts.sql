WITH accounts AS (
    FROM md_account_d
    WHERE DATE '2018-03-31' BETWEEN data_actual_date AND data_actual_end_date
    QUALIFY data_actual_date = max(data_actual_date) OVER (PARTITION BY account_rk)
), currencies AS (
    FROM {load_currencies}
    WHERE DATE '2018-03-31' BETWEEN data_actual_date AND ifnull(data_actual_end_date, DATE '2999-12-31')
    QUALIFY data_actual_date = max(data_actual_date) OVER (PARTITION BY currency_rk)
)
SELECT account_rk, currency_rk, a.currency_code, c.currency_code AS listed_code,
       CASE WHEN c.currency_code IS NULL THEN 'not_listed'
            WHEN (a.currency_code IN ('810', '643')) <> (c.currency_code IN ('810', '643'))
                THEN 'wrong_report_column'
            ELSE 'other_code' END AS issue
FROM accounts a LEFT JOIN currencies c USING (currency_rk)
WHERE replace(a.currency_code, '810', '643') IS DISTINCT FROM replace(c.currency_code, '810', '643')
