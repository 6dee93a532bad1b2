WITH valued AS (
    SELECT oper_date, debet_account_rk, credit_account_rk,
           d.currency_rk AS debet_currency_rk, c.currency_rk AS credit_currency_rk,
           round(debet_amount * if(d.currency_code IN ('810', '643'), 1, d.quote), 8) AS debet_rub,
           round(credit_amount * if(c.currency_code IN ('810', '643'), 1, c.quote), 8) AS credit_rub
    FROM {looked_up_postings}
    WHERE d.currency_rk <> c.currency_rk
)
SELECT *, (credit_rub - debet_rub)::DOUBLE / debet_rub::DOUBLE AS deviation
FROM valued
WHERE debet_rub > 0 AND credit_rub > 0 AND 20 * abs(credit_rub - debet_rub) > debet_rub
