-- The well-formed lines of the contract and scam exports, with their unquoted fields.
SELECT export_name, line_id, line,
    [CASE WHEN x[1] = '"' THEN replace(x[2:-2], '""', '"') ELSE x END
        FOR x IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,"]*)', 1)] AS f
FROM (
    SELECT 'contracts' AS export_name, * FROM contract_lines
    UNION ALL SELECT 'scams', * FROM scam_lines
)
WHERE regexp_full_match(',' || line, '(,("([^"]|"")*"|[^,"]*))+')
