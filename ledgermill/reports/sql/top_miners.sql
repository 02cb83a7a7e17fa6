SELECT CAST(row_number() OVER (ORDER BY sum(size) DESC, miner) AS INTEGER) AS place,
    miner, CAST(sum(size) AS BIGINT) AS total_size
FROM export_blocks WHERE size IS NOT NULL
GROUP BY miner
QUALIFY place <= 10
