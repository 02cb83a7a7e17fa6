SELECT category, min(month) AS first_month, max(month) AS last_month
FROM scam_payments WHERE category IS NOT NULL
GROUP BY category
