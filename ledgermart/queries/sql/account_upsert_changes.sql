WITH states AS MATERIALIZED (FROM {account_states} WHERE source = 'dated'), compared AS (
    SELECT n.*, o.delivery IS NULL AS is_new, concat_ws(',',
               if(n.data_actual_end_date <> o.data_actual_end_date, 'data_actual_end_date', NULL),
               if(n.account_number <> o.account_number, 'account_number', NULL),
               if(n.char_type <> o.char_type, 'char_type', NULL),
               if(n.currency_rk <> o.currency_rk, 'currency_rk', NULL),
               if(n.currency_code <> o.currency_code, 'currency_code', NULL)) AS changed
    FROM states n
    ASOF LEFT JOIN states o
        ON n.account_rk = o.account_rk AND n.data_actual_date = o.data_actual_date AND n.delivery > o.delivery
)
SELECT delivery::DATE AS delivered_on, * EXCLUDE (source, delivery, is_final, is_new, changed),
       if(is_new, 'insert', 'update') AS action, nullif(changed, '') AS changed_columns
FROM compared
WHERE delivery <> '' AND (is_new OR changed <> '')
