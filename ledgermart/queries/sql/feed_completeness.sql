WITH delivered AS (
    SELECT 'ft_posting_f' AS feed, delivered_on FROM raw_ft_posting_f
    UNION ALL SELECT 'ft_balance_f', delivered_on FROM raw_ft_balance_f
    UNION ALL SELECT 'md_account_d', delivered_on FROM raw_md_account_d
    UNION ALL SELECT 'md_exchange_rate_d', delivered_on FROM raw_md_exchange_rate_d
    UNION ALL SELECT 'md_ledger_account_s', delivered_on FROM raw_md_ledger_account_s
), expected AS (
    SELECT DISTINCT feed FROM {feed_fields} WHERE feed <> 'dm_f101_round_f'
), days AS (
    SELECT day, feed, count(*) FILTER (delivered_on = day) AS records,
           max(delivered_on) FILTER (delivered_on <= day) AS latest
    FROM (SELECT DISTINCT delivered_on AS day FROM delivered), expected LEFT JOIN delivered USING (feed)
    WHERE feed <> 'md_currency_d'
    GROUP BY ALL
), inbox AS (
    SELECT feed, count(DISTINCT file_name) AS files,
           count(DISTINCT file_name) FILTER (NOT landed) AS refused_files,
           count(*) FILTER (landed AND line_no > 1 AND octet_length(line_bytes) > 0) AS records
    FROM expected LEFT JOIN {landed_files} USING (feed) LEFT JOIN feed_lines USING (feed, file_name)
    GROUP BY feed
)
SELECT 'inbox' AS batch, feed,
       CASE WHEN files = 0 THEN 'absent' WHEN refused_files = files THEN 'refused'
            WHEN refused_files > 0 THEN 'partial' WHEN records = 0 THEN 'empty' ELSE 'present' END AS status,
       files, refused_files, records, NULL::DATE AS last_delivered_on
FROM inbox
UNION ALL
SELECT 'inbox', feed, 'unexpected', count(DISTINCT file_name), NULL, NULL, NULL
FROM feed_lines WHERE feed NOT IN (SELECT feed FROM {feed_fields}) GROUP BY feed
UNION ALL
SELECT day::VARCHAR, feed, if(records > 0, 'present', 'absent'), NULL, NULL, records, latest FROM days
