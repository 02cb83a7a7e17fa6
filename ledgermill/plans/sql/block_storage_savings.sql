SELECT column_name, hex_digits, hex_digits * 4 AS bits_saved, hex_digits / 2 AS bytes_saved
FROM (
    SELECT *, sha3_uncles + logs_bloom + transactions_root + state_root + receipts_root AS total
    FROM block_hex_lengths
) UNPIVOT (hex_digits FOR column_name IN (COLUMNS(*)))
