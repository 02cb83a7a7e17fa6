-- The elements of every upload that is a JSON array, with the JSON types of their values.
WITH arrays AS (
    SELECT object_path, CASE WHEN json_valid(body) THEN json_extract(body, '$[*]') END AS records
    FROM old_uploads
), elements AS (
    SELECT object_path, CAST(generate_subscripts(records, 1) AS INTEGER) AS record_no,
        unnest(records) AS record
    FROM arrays
), keyed AS (
    SELECT object_path, record_no, record ->> '$[0]' AS record_key,
        coalesce(json_array_length(record) = 2 AND json_type(record, '$[0]') = 'VARCHAR', false)
            AS is_record,
        CASE WHEN json_type(record, '$[1]') = 'ARRAY' THEN json_extract(record, '$[1][*]')
            ELSE [json_extract(record, '$[1]')] END AS items,
        json_type(record, '$[1]') = 'ARRAY' AS is_nested
    FROM elements
)
SELECT *,
    [CASE WHEN json_type(x) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        WHEN json_type(x) = 'VARCHAR' THEN 'string' ELSE 'other' END FOR x IN items] AS kinds
FROM keyed
