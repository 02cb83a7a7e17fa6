SELECT sha256(bytecode) AS code_hash, count(DISTINCT address) AS contract_count,
    min(address) AS first_address, count(tx_hash) AS tx_count,
    coalesce(sum(value), 0) AS total_value
FROM (SELECT DISTINCT bytecode, address FROM ledger_contracts WHERE bytecode NOT IN ('', '0x'))
LEFT JOIN ledger_txs ON to_address = address
GROUP BY bytecode HAVING contract_count >= 2
