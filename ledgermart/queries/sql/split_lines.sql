-- Bytes are decoded by way of their hex digits; a Latin-1 byte is its own code point.
WITH bytes AS (
    SELECT feed, file_name, line_no,
           if(line_no = 1, regexp_replace(hex(line_bytes), '^EFBBBF', ''), hex(line_bytes)) AS digits
    FROM feed_lines
), lines AS (
    SELECT feed, file_name, line_no,
           CASE WHEN digits = '' THEN ''
                WHEN feed = 'md_currency_d' THEN array_to_string(list_transform(
                    regexp_extract_all(digits, '..'), lambda pair: chr(('0x' || pair)::INTEGER)), '')
                ELSE try(decode(unhex(digits))) END AS line
    FROM bytes
), pieces AS (
    SELECT *, regexp_extract_all(line || ';', '(?:"(?:[^"]|"")*"|[^";][^;]*|);') AS pieces FROM lines
)
SELECT feed, file_name, line_no, line = '' AS is_empty,
       ifnull(array_to_string(pieces, '') = line || ';', false) AS is_readable,
       list_transform(pieces, lambda p: if(p[1] = '"', replace(p[2:-3], '""', '"'), p[:-2])) AS fields
FROM pieces
