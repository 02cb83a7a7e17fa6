-- Every paid scam with its place by exact mean and by exact total.
SELECT scam_id, CAST(wei AS DOUBLE) / 1e20 AS total_value, n AS tx_count,
    total_value / n AS avg_value,
    row_number() OVER (ORDER BY wei // n DESC, (wei % n) / n DESC, scam_id) AS place_by_mean,
    row_number() OVER (ORDER BY wei DESC, scam_id) AS place_by_total
FROM (
    SELECT scam_id, CAST(sum(value) AS HUGEINT) AS wei, count(*) AS n
    FROM export_payments GROUP BY scam_id
)
