SELECT month, category, CAST(sum(value) AS DOUBLE) / 1e20 AS total_value, count(*) AS tx_count
FROM export_payments GROUP BY month, category
