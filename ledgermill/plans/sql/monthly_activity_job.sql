SELECT month, tx_count, avg_value FROM monthly_tx_count LEFT JOIN monthly_avg_value USING (month)
