WITH named AS (
    SELECT *, regexp_extract(object_path, '/(categories|listings|gas|prices)\.txt$', 1) AS sheet
    FROM upload_records
), good AS (
    SELECT * FROM named WHERE sheet <> ''
    QUALIFY bool_and(is_record AND coalesce(TRY_CAST(items[-1] AS DOUBLE) % 1 = 0, false)
        AND TRY_CAST(items[-1] AS BIGINT) IS NOT NULL
        AND kinds = CASE sheet WHEN 'categories' THEN ['string', 'number', 'number']
            ELSE ['number', 'number'] END) OVER (PARTITION BY object_path)
)
SELECT object_path, record_no,
    CASE WHEN sheet <> 'listings' AND regexp_full_match(record_key, '[0-9]{4}-[0-9]{2}')
        THEN TRY_CAST(record_key || '-01' AS DATE) END AS month_start,
    CASE sheet WHEN 'categories' THEN items[1] ->> '$' WHEN 'listings' THEN record_key END AS label,
    CAST(items[-2] AS DOUBLE) AS total, CAST(items[-1] AS BIGINT) AS tx_count,
    total / nullif(tx_count, 0) AS average
FROM good
