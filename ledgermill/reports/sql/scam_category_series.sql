SELECT CAST(month || '-01' AS DATE) AS month_start, count(*) AS tx_count,
    CAST(sum(value) AS DOUBLE) / 1e20 AS total_value, total_value / tx_count AS avg_value,
    CAST(sum(sum(value)) OVER (ORDER BY month) AS DOUBLE) / 1e20 AS running_value
FROM scam_payments WHERE category = 'Phishing'
GROUP BY month
