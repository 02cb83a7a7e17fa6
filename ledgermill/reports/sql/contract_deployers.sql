WITH creations AS (
    SELECT block_number, input_data AS bytecode, from_address FROM latest_txs
    WHERE from_address IS NOT NULL AND to_address IS NULL AND input_data NOT IN ('', '0x')
), matched AS (
    SELECT address, count(DISTINCT from_address) AS candidates,
        CASE WHEN candidates = 1 THEN min(from_address) END AS deployer,
        CASE WHEN candidates = 1 THEN min(sha256(bytecode)) FILTER (from_address IS NOT NULL) END
            AS code_hash
    FROM ledger_contracts LEFT JOIN creations USING (block_number, bytecode) GROUP BY address
), linked AS (
    SELECT address FROM scam_listings
    UNION
    SELECT to_address FROM latest_txs
    WHERE value > 0 AND from_address IN (SELECT address FROM scam_listings)
)
SELECT *,
    CASE WHEN candidates = 1 THEN count(*) OVER (PARTITION BY deployer) END AS deployer_contracts,
    CASE WHEN candidates = 1 THEN EXISTS (SELECT 1 FROM linked WHERE linked.address = deployer) END
        AS scam_linked
FROM matched
