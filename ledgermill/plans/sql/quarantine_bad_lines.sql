SELECT * FROM (
    SELECT 'tx_lines' AS export_name, line_id, raw.file_name,
        CASE WHEN is_header IS NULL THEN 'width' WHEN is_header THEN 'header'
            WHEN block_timestamp IS NULL THEN 'block_timestamp' WHEN value IS NULL THEN 'value'
            WHEN gas IS NULL THEN 'gas' WHEN gas_price IS NULL THEN 'gas_price' END AS reason,
        raw.line
    FROM tx_lines AS raw LEFT JOIN export_txs USING (line_id)
    UNION ALL
    SELECT 'block_lines', line_id, file_name,
        CASE WHEN is_header IS NULL THEN 'width' WHEN is_header THEN 'header'
            WHEN size IS NULL THEN 'size' END,
        line
    FROM block_lines LEFT JOIN export_blocks USING (line_id)
    UNION ALL
    SELECT 'contract_lines', line_id, file_name,
        CASE WHEN len(string_split(line, ',')) = 6 THEN 'header' ELSE 'width' END, line
    FROM contract_lines ANTI JOIN export_contracts USING (line_id)
    UNION ALL
    SELECT 'scam_lines', line_id, file_name,
        CASE WHEN len(string_split(line, ',')) = 8 THEN 'header' ELSE 'width' END, line
    FROM scam_lines ANTI JOIN export_scams USING (line_id)
) WHERE reason IS NOT NULL
