-- The lines of the contract export that have 6 fields and are no header.
SELECT line_id, f[1] AS address
FROM (SELECT line_id, string_split(line, ',') AS f FROM contract_lines)
WHERE len(f) = 6 AND f[1] <> 'address'
