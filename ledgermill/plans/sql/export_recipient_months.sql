SELECT to_address AS address, month, sum(value) AS total_value, count(*) AS tx_count,
    concat('{"address":', to_json(to_address), ',"month":"', month, '","total_value":', sum(value),
        ',"tx_count":', count(*), '}') AS json_line
FROM dated_txs WHERE to_address IS NOT NULL AND value IS NOT NULL AND month IS NOT NULL
GROUP BY to_address, month
