WITH listed AS (
    SELECT f[1] AS address, bool_and(len(string_split(line, ',')) <> 6) AS recovered
    FROM strict_csv_lines
    WHERE export_name = 'contracts' AND len(f) = 6 AND f[1] <> 'address'
    GROUP BY address
)
SELECT CAST(row_number() OVER (ORDER BY sum(value) DESC, address) AS INTEGER) AS place,
    address, CAST(sum(value) AS DOUBLE) AS total_value, recovered
FROM export_txs JOIN listed ON to_address = address
WHERE month IS NOT NULL AND value IS NOT NULL
GROUP BY address, recovered
QUALIFY place <= 10
