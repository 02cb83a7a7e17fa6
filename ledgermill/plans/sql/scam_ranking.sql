SELECT CAST(place_by_mean AS INTEGER) AS place, scam_id, total_value, tx_count, avg_value
FROM scam_places WHERE place_by_mean <= 5
