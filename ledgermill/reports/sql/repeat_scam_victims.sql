WITH losses AS (
    SELECT from_address AS victim, to_address, value FROM latest_txs
    WHERE value > 0 AND to_address IN (SELECT address FROM scam_listings)
        AND from_address NOT IN (SELECT address FROM scam_listings WHERE address IS NOT NULL)
), scams AS (
    SELECT victim, count(DISTINCT scam_id) AS scam_count
    FROM losses JOIN scam_listings ON to_address = address
    GROUP BY victim
)
SELECT victim, count(DISTINCT to_address) AS address_count, scam_count,
    count(*) AS payment_count, sum(value) AS total_lost
FROM losses JOIN scams USING (victim)
GROUP BY victim, scam_count HAVING address_count >= 2
