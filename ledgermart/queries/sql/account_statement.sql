WITH days AS (
    SELECT account_rk, on_date AS oper_date, sign,
           ifnull(lag(balance_out) OVER (PARTITION BY account_rk ORDER BY on_date), 0) AS brought_forward
    FROM {quarter_balances}
), lines AS (
    SELECT *, row_number() OVER (
        PARTITION BY account_rk ORDER BY oper_date, received_at, leg = 'credit', other_account_rk, amount NULLS LAST
    ) AS line_no
    FROM {posting_legs} JOIN days USING (account_rk, oper_date)
    WHERE year(oper_date) = 2018
)
SELECT account_rk, line_no, oper_date, leg, other_account_rk, amount,
       brought_forward + sum(sign * ifnull(if(leg = 'debit', amount, -amount), 0))
           OVER (PARTITION BY account_rk, oper_date ORDER BY line_no) AS balance_after
FROM lines
