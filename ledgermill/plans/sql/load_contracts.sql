SELECT line_id, f[1] AS address, f[2] AS bytecode,
    CASE WHEN f[3] = '' THEN [] ELSE string_split(f[3], ',') END AS selectors,
    CASE lower(f[4]) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_token,
    CASE lower(f[5]) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_collectible,
    CASE WHEN regexp_full_match(f[6], '[ \t]*[+-]?[0-9]+[ \t]*')
        THEN TRY_CAST(f[6] AS BIGINT) END AS block_number,
    len(string_split(line, ',')) <> 6 AS recovered
FROM strict_csv_lines
WHERE export_name = 'contracts' AND len(f) = 6 AND f[1] <> 'address'
