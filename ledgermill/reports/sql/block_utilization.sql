SELECT b.day, count(*) AS block_count, count(*) FILTER (b.declared_txs = 0) AS empty_blocks,
    avg(b.size) AS avg_size,
    sum(b.gas_used) FILTER (b.gas_limit IS NOT NULL)
        / nullif(sum(b.gas_limit) FILTER (b.gas_used IS NOT NULL), 0) AS utilization,
    avg(b.block_timestamp - p.block_timestamp) AS avg_interval
FROM dated_blocks AS b LEFT JOIN dated_blocks AS p ON p.block_hash = b.parent_hash
WHERE b.day IS NOT NULL
GROUP BY b.day
