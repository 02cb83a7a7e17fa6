SELECT 'monthly_counts' AS result_name, 'monthly_activity_job' AS job_name, count(*) AS row_count
FROM monthly_tx_count
UNION ALL SELECT 'monthly_means', 'monthly_activity_job', count(*) FROM monthly_avg_value
UNION ALL SELECT 'top_contracts', 'top_contracts_job', count(*) FROM top_contracts
UNION ALL SELECT 'top_miners', 'top_miners_job', count(*) FROM top_miners
UNION ALL SELECT 'scam_categories', 'scam_inflow_job', count(*) FROM scam_monthly_by_category
UNION ALL SELECT 'scam_totals', 'scam_inflow_job', count(*) FROM scam_totals
UNION ALL SELECT 'gas_prices', 'gas_trends_job', count(*) FROM monthly_gas_price
UNION ALL SELECT 'contract_gas', 'gas_trends_job', count(*) FROM monthly_contract_gas
UNION ALL SELECT 'block_footprint', 'block_footprint_job', count(*) FROM block_hex_lengths
