WITH cuts AS (
    SELECT DISTINCT account_rk, unnest([data_actual_date, data_actual_end_date + 1]) AS day FROM md_account_d
), states AS (
    SELECT *, (
        SELECT arg_max(struct_pack(account_number, char_type, currency_rk, currency_code), data_actual_date)
        FROM md_account_d v
        WHERE v.account_rk = c.account_rk AND data_actual_date <= c.day AND c.day <= data_actual_end_date
    ) AS state
    FROM cuts c
), changes AS (
    FROM states QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY account_rk ORDER BY day)
), runs AS (
    SELECT *, lead(day) OVER (PARTITION BY account_rk ORDER BY day) - 1 AS valid_to FROM changes
)
SELECT account_rk, day AS valid_from, valid_to, state.* FROM runs WHERE state IS NOT NULL
