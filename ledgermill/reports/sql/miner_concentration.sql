WITH miners AS (
    SELECT month, miner, sum(size) AS own, sum(sum(size)) OVER (PARTITION BY month) AS total,
        sum(sum(size)) OVER (PARTITION BY month ORDER BY sum(size) DESC, miner) AS running
    FROM dated_blocks WHERE miner IS NOT NULL AND month IS NOT NULL AND size > 0
    GROUP BY month, miner
)
SELECT month, count(*) AS miner_count, CAST(total AS BIGINT) AS total_size,
    arg_min(miner, running) AS top_miner, max(own) / total AS top_share,
    sum((own / total) ^ 2) AS concentration,
    count(*) FILTER (2 * running <= total) + 1 AS majority_miners
FROM miners GROUP BY month, total
