SELECT month, prices.tx_count, total_gas_price, avg_gas_price,
    coalesce(calls.tx_count, 0) AS contract_tx_count, coalesce(total_gas, 0) AS total_gas, avg_gas
FROM monthly_gas_price AS prices LEFT JOIN monthly_contract_gas AS calls USING (month)
