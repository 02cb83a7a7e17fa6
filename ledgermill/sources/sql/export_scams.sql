-- The lines of the scam export that have 8 fields and are no header.
SELECT line_id, f[1] AS scam_id, f[5] AS category, f[7] AS address
FROM (SELECT line_id, string_split(line, ',') AS f FROM scam_lines)
WHERE len(f) = 8 AND [f[1], f[5], f[7]] <> ['scam_id', 'category', 'address']
