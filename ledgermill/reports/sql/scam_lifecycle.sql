WITH payments AS (
    SELECT * FROM latest_txs
    JOIN (SELECT DISTINCT scam_id, address FROM scam_listings) ON to_address = address
    WHERE value > 0 AND month IS NOT NULL
), peaks AS (
    SELECT scam_id, month AS peak_month FROM payments GROUP BY scam_id, month
    QUALIFY row_number() OVER (PARTITION BY scam_id ORDER BY sum(value) DESC, month) = 1
), scams AS (
    SELECT scam_id, count(DISTINCT address) AS address_count,
        count(*) FILTER (status = 'Active') > 0 AS is_active
    FROM scam_listings GROUP BY scam_id
)
SELECT scam_id, address_count, is_active, count(tx_hash) AS payment_count,
    count(DISTINCT from_address) AS victim_count, coalesce(sum(value), 0) AS total_value,
    min(block_timestamp) AS first_paid, max(block_timestamp) AS last_paid, peak_month
FROM scams LEFT JOIN payments USING (scam_id) LEFT JOIN peaks USING (scam_id)
GROUP BY ALL
