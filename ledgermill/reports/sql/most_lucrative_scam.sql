SELECT 'avg' AS measure, scam_id, avg_value AS best_value FROM scam_places WHERE place_by_mean = 1
UNION ALL
SELECT 'total', scam_id, total_value FROM scam_places WHERE place_by_total = 1
