WITH reloaded AS (FROM {load_postings})
SELECT * FROM {account_turnover} WHERE on_date NOT BETWEEN DATE '2018-01-01' AND DATE '2018-01-31'
UNION ALL
SELECT * FROM (WITH ft_posting_f AS MATERIALIZED (SELECT *, NULL AS received_at FROM reloaded) FROM {account_turnover})
WHERE on_date BETWEEN DATE '2018-01-01' AND DATE '2018-01-31'
