SELECT 'category' AS report, category AS label, month, total_value, tx_count
FROM scam_monthly_by_category
UNION ALL
SELECT 'scam', scam_id, 'all', total_value, tx_count FROM scam_totals
