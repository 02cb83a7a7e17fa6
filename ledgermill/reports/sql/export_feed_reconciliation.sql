WITH exported AS (
    SELECT tx_hash, month, nullif(from_address, '') AS from_address,
        nullif(to_address, '') AS to_address, value, gas, gas_price, block_timestamp
    FROM export_txs WHERE month IS NOT NULL AND tx_hash <> ''
), delivered AS (
    SELECT tx_hash, month, from_address, to_address, value, gas, gas_price, block_timestamp
    FROM dated_txs WHERE month IS NOT NULL
), judged AS (
    SELECT min(month) AS month,
        tx_hash IN (SELECT tx_hash FROM exported) AS in_export,
        tx_hash IN (SELECT tx_hash FROM delivered) AS in_feed,
        tx_hash IN (SELECT tx_hash FROM (FROM exported INTERSECT FROM delivered)) AS agrees
    FROM (FROM exported UNION ALL FROM delivered)
    GROUP BY tx_hash
)
SELECT month, count(*) FILTER (NOT in_feed) AS export_only,
    count(*) FILTER (NOT in_export) AS feed_only, count(*) FILTER (agrees) AS agreed,
    count(*) FILTER (in_export AND in_feed AND NOT agrees) AS disputed
FROM judged GROUP BY month
