SELECT CAST(coalesce(sum(length(COLUMNS(*)) - 2), 0) AS BIGINT)
FROM (
    SELECT sha3_uncles, logs_bloom, transactions_root, state_root, receipts_root
    FROM export_blocks WHERE NOT is_header
)
