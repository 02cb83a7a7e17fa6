-- The lines of the block export that have 19 fields, typed.
WITH split AS (
    SELECT line_id, string_split(line, ',') AS f FROM block_lines
), parsed AS (
    SELECT *,
        [CASE WHEN regexp_full_match(x, '[ \t]*[+-]?[0-9]+[ \t]*') THEN TRY_CAST(x AS BIGINT) END
            FOR x IN f] AS integers,
        [CASE WHEN regexp_full_match(x,
                '[ \t]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t]*')
            THEN TRY_CAST(trim(x, e' \t') AS DECIMAL(38, 0)) END FOR x IN f] AS amounts
    FROM split WHERE len(f) = 19
)
SELECT line_id, integers[1] AS block_number, f[2] AS block_hash, f[3] AS parent_hash,
    f[4] AS seal_nonce, f[5] AS sha3_uncles, f[6] AS logs_bloom, f[7] AS transactions_root,
    f[8] AS state_root, f[9] AS receipts_root, f[10] AS miner, amounts[11] AS difficulty,
    amounts[12] AS total_difficulty, integers[13] AS size, f[14] AS extra_data,
    integers[15] AS gas_limit, integers[16] AS gas_used, integers[17] AS block_timestamp,
    integers[18] AS declared_txs, amounts[19] AS base_fee,
    f[5:10] = ['sha3_uncles', 'logs_bloom', 'transactions_root', 'state_root', 'receipts_root',
        'miner'] AND f[13] = 'size' AS is_header
FROM parsed
