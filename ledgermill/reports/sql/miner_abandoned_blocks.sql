SELECT miner, count(*) FILTER (on_main) AS main_blocks,
    CAST(coalesce(sum(size) FILTER (on_main), 0) AS BIGINT) AS main_size,
    count(*) FILTER (NOT on_main) AS abandoned_blocks,
    CAST(coalesce(sum(size) FILTER (NOT on_main), 0) AS BIGINT) AS abandoned_size,
    abandoned_blocks / count(*) AS abandoned_share
FROM dated_blocks JOIN main_chain_blocks USING (block_hash)
WHERE miner IS NOT NULL
GROUP BY miner
