-- Each feed's columns as name:form. `!` marks a required column and `*` one of the key.
WITH feeds(feed, fields) AS (VALUES
    ('ft_balance_f', 'on_date:d.m.y!* account_rk:integer!* currency_rk:integer balance_out:amount'),
    ('ft_posting_f', 'oper_date:d-m-y! credit_account_rk:integer! debet_account_rk:integer! '
        || 'credit_amount:amount debet_amount:amount'),
    ('md_account_d', 'data_actual_date:y-m-d!* data_actual_end_date:y-m-d! account_rk:integer!* '
        || 'account_number:cut20! char_type:cut1! currency_rk:integer! currency_code:cut3!'),
    ('md_currency_d', 'currency_rk:integer!* data_actual_date:y-m-d!* data_actual_end_date:y-m-d '
        || 'currency_code:cut3 code_iso_char:cut3'),
    ('md_exchange_rate_d', 'data_actual_date:y-m-d!* data_actual_end_date:y-m-d currency_rk:integer!* '
        || 'reduced_cource:amount code_iso_num:cut3'),
    ('md_ledger_account_s', 'chapter:cut1 chapter_name:cut16 section_number:integer section_name:cut22 '
        || 'subsection_name:cut21 ledger1_account:integer ledger1_account_name:cut47 '
        || 'ledger_account:integer!* ledger_account_name:cut153 characteristic:cut1 '
        || 'start_date:y-m-d!* end_date:y-m-d'),
    ('dm_f101_round_f', 'from_date:y-m-d to_date:y-m-d chapter:max1 ledger_account:max5 characteristic:max1 '
        || 'balance_in_rub:amount balance_in_val:amount balance_in_total:amount '
        || 'turn_deb_rub:amount turn_deb_val:amount turn_deb_total:amount '
        || 'turn_cre_rub:amount turn_cre_val:amount turn_cre_total:amount '
        || 'balance_out_rub:amount balance_out_val:amount balance_out_total:amount')
), fields AS (
    SELECT feed, unnest(string_split(fields, ' ')) AS field,
           generate_subscripts(string_split(fields, ' '), 1) AS position
    FROM feeds
)
SELECT feed, position, split_part(field, ':', 1) AS column_name,
       regexp_extract(field, ':([a-z.-]+)', 1) AS form,
       try_cast(regexp_extract(field, ':[a-z]+([0-9]+)', 1) AS INTEGER) AS width,
       contains(field, '!') AS required, contains(field, '*') AS in_key
FROM fields
