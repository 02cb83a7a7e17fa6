WITH fees AS (
    SELECT b.month, gas * CAST(gas_price AS HUGEINT) AS offer,
        gas * CAST(least(gas_price, coalesce(base_fee, 0)) AS HUGEINT) AS burn
    FROM latest_txs JOIN dated_blocks AS b USING (block_hash)
    WHERE b.month IS NOT NULL AND gas IS NOT NULL AND gas_price IS NOT NULL
)
SELECT month, count(*) AS tx_count, CAST(sum(burn) AS DECIMAL(38, 0)) AS burned,
    CAST(sum(offer - burn) AS DECIMAL(38, 0)) AS tips,
    sum(burn) / nullif(sum(offer), 0) AS burned_share
FROM fees GROUP BY month
