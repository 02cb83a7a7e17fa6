WITH offers AS (
    SELECT block_hash, gas_used, declared_txs, tx_hash, gas, CAST(gas_price AS HUGEINT) AS price,
        gas - 21000 AS room,
        gas_used - 21000 * count(tx_hash) OVER (PARTITION BY block_hash) AS spare,
        sum(gas - 21000) OVER (PARTITION BY block_hash ORDER BY gas_price, tx_hash) AS upwards,
        sum(gas - 21000) OVER (PARTITION BY block_hash ORDER BY gas_price DESC, tx_hash) AS downwards
    FROM (SELECT DISTINCT block_hash, gas_used, declared_txs FROM ledger_blocks)
    LEFT JOIN latest_txs USING (block_hash)
), judged AS (
    SELECT block_hash, count(tx_hash) AS tx_count,
        CASE WHEN gas_used IS NULL OR declared_txs IS DISTINCT FROM count(tx_hash)
                OR least(count(gas), count(price)) < count(tx_hash) THEN 'incomplete'
            WHEN min(room) < 0 OR min(spare) < 0 OR gas_used > coalesce(sum(gas), 0)
                THEN 'inconsistent'
            ELSE 'bounded' END AS status
    FROM offers GROUP BY block_hash, gas_used, declared_txs
), fees AS (
    SELECT block_hash,
        coalesce(sum(price * (gas - least(room, greatest(upwards - spare, 0)))), 0) AS low,
        coalesce(sum(price * (gas - least(room, greatest(downwards - spare, 0)))), 0) AS high
    FROM offers JOIN judged USING (block_hash) WHERE status = 'bounded' GROUP BY block_hash
)
SELECT block_hash, status, tx_count, CAST(low AS DECIMAL(38, 0)) AS least_fee,
    CAST(high AS DECIMAL(38, 0)) AS greatest_fee
FROM judged LEFT JOIN fees USING (block_hash)
