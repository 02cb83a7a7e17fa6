WITH names AS (
    SELECT unnest(['sha3_uncles', 'logs_bloom', 'transactions_root', 'state_root', 'receipts_root'])
        AS column_name
), counted AS (
    SELECT column_name, hex_value[3:] AS digits, count(*) AS n
    FROM dated_blocks UNPIVOT (hex_value FOR column_name IN (
        sha3_uncles, logs_bloom, transactions_root, state_root, receipts_root))
    GROUP BY column_name, hex_value
)
SELECT column_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS value_count, count(n) AS distinct_count,
    coalesce(max(n), 0) AS top_count,
    CAST(coalesce(sum(n * length(digits)), 0) AS BIGINT) AS hex_digits,
    CAST(coalesce(sum(n * len(regexp_extract_all(digits, '0'))), 0) AS BIGINT) AS zero_digits,
    CAST(coalesce(sum(length(digits)), 0) AS BIGINT) AS distinct_digits
FROM names LEFT JOIN counted USING (column_name)
GROUP BY column_name
