-- The lines of the transaction export that have 15 fields, typed.
WITH split AS (
    SELECT line_id, file_name, line, string_split(line, ',') AS f FROM tx_lines
), parsed AS (
    SELECT *,
        [CASE WHEN regexp_full_match(x, '[ \t]*[+-]?[0-9]+[ \t]*') THEN TRY_CAST(x AS BIGINT) END
            FOR x IN f] AS integers,
        [CASE WHEN regexp_full_match(x,
                '[ \t]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t]*')
            THEN TRY_CAST(trim(x, e' \t') AS DECIMAL(38, 0)) END FOR x IN f] AS amounts
    FROM split WHERE len(f) = 15
)
SELECT line_id, file_name, line,
    strftime(make_timestamp(integers[12] * 1000000), '%Y-%m') AS month,
    f[1] AS tx_hash, integers[2] AS nonce, f[3] AS block_hash, integers[4] AS block_number,
    integers[5] AS tx_index, f[6] AS from_address, f[7] AS to_address, amounts[8] AS value,
    integers[9] AS gas, amounts[10] AS gas_price, f[11] AS input_data,
    integers[12] AS block_timestamp, amounts[13] AS max_fee, amounts[14] AS max_tip,
    integers[15] AS tx_type,
    f[7:10] = ['to_address', 'value', 'gas', 'gas_price'] AND f[12] = 'block_timestamp' AS is_header
FROM parsed
