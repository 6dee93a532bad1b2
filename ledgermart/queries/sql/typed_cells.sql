-- Every value of the dated deliveries and the landed files, with its typed form as plain text.
WITH records AS MATERIALIZED (
    SELECT row_number() OVER () AS record, *
    FROM (
        SELECT 'dated' AS source, feed, delivered_on::VARCHAR AS delivery, texts FROM {delivered_records}
        UNION ALL
        SELECT 'file', feed, file_name, texts FROM {landed_records}
    )
), cells AS (
    SELECT * EXCLUDE texts, texts[position] AS raw_value,
           CASE WHEN column_name IN ('section_number', 'ledger1_account')
                    OR (feed = 'md_currency_d' AND column_name = 'currency_code')
                    THEN nullif(trim(raw_value, ' '), '')
                WHEN column_name = 'code_iso_char'
                    THEN nullif(array_to_string(regexp_extract_all(raw_value, '[A-Z]'), ''), '')
                WHEN column_name = 'end_date' THEN nullif(raw_value, '')
                ELSE raw_value END AS cleaned,
           trim(cleaned, ' ') AS bare,
           CASE WHEN form = 'y-m-d' THEN string_split(bare, '-')
                WHEN form LIKE 'd_m_y' THEN list_reverse(string_split(bare, form[2])) END AS ymd
    FROM records JOIN {feed_fields} USING (feed)
)
SELECT * EXCLUDE (cleaned, bare, ymd),
       CASE WHEN form = 'cut' THEN cleaned[:width]
            WHEN form = 'max' AND length(cleaned) <= width THEN cleaned
            WHEN form = 'integer' AND regexp_full_match(bare, '[+-]?[0-9]+')
                THEN try_cast(bare AS BIGINT)::VARCHAR
            WHEN form = 'amount' AND regexp_full_match(bare, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                THEN try_cast(bare AS DECIMAL(23, 8))::VARCHAR
            WHEN len(ymd) = 3 AND ymd[1] <> '0000'
                AND regexp_full_match(array_to_string(ymd, '-'), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                THEN try_cast(array_to_string(ymd, '-') AS DATE)::VARCHAR END AS typed,
       CASE WHEN cleaned IS NULL THEN if(required, 'missing', NULL)
            WHEN typed IS NULL THEN 'malformed' END AS reason
FROM cells
