WITH classified AS (
    SELECT month, month[1:4] AS year, value,
        CASE WHEN to_address IS NULL THEN 'creation'
            WHEN to_address IN (SELECT address FROM scam_listings) THEN 'scam'
            WHEN to_address IN (SELECT address FROM ledger_contracts) THEN 'contract'
            ELSE 'account' END AS kind
    FROM dated_txs WHERE month IS NOT NULL
)
SELECT coalesce(month, year, 'all') AS period, coalesce(kind, 'all') AS recipient_kind,
    count(*) AS tx_count, coalesce(sum(value), 0) AS total_value,
    count(*) / max(count(*)) OVER (PARTITION BY year, month) AS tx_share
FROM classified
GROUP BY ROLLUP (year, month), ROLLUP (kind)
HAVING count(*) > 0
