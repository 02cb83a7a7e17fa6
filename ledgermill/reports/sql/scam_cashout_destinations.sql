WITH flows AS (
    SELECT to_address AS destination, from_address, value FROM latest_txs
    WHERE value > 0 AND day IS NOT NULL AND from_address IN (SELECT address FROM scam_listings)
        AND to_address NOT IN (SELECT address FROM scam_listings WHERE address IS NOT NULL)
), scams AS (
    SELECT destination, count(DISTINCT scam_id) AS scam_count
    FROM flows JOIN scam_listings ON from_address = address
    GROUP BY destination
)
SELECT destination, count(DISTINCT from_address) AS address_count, scam_count,
    count(*) AS payment_count, sum(value) AS total_value
FROM flows JOIN scams USING (destination)
GROUP BY destination, scam_count
