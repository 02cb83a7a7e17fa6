SELECT CAST(month || '-01' AS DATE) AS month_start, category, total_value / tx_count AS avg_value
FROM scam_monthly_by_category
