WITH counts(rule_name, total_lines, right_width, passed) AS (
    SELECT 'tx_time', (SELECT count(*) FROM tx_lines), count(*), count(month) FROM export_txs
    UNION ALL
    SELECT 'tx_value', (SELECT count(*) FROM tx_lines), count(*),
        count(month) FILTER (value IS NOT NULL) FROM export_txs
    UNION ALL
    SELECT 'tx_gas_price', (SELECT count(*) FROM tx_lines), count(*),
        count(month) FILTER (gas_price IS NOT NULL) FROM export_txs
    UNION ALL
    SELECT 'block_width', (SELECT count(*) FROM block_lines), count(*), count(*) FROM export_blocks
    UNION ALL
    SELECT 'block_size', (SELECT count(*) FROM block_lines), count(*), count(size)
    FROM export_blocks
    UNION ALL
    SELECT 'contract_width', count(*), count(*) FILTER (len(string_split(line, ',')) = 6) AS n, n
    FROM contract_lines
    UNION ALL
    SELECT 'scam_width', count(*), count(*) FILTER (len(string_split(line, ',')) = 8) AS n, n
    FROM scam_lines
)
SELECT rule_name, total_lines, total_lines - right_width AS wrong_width,
    right_width - passed AS bad_number, passed
FROM counts
