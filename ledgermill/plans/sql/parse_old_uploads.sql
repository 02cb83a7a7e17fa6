WITH good AS (
    SELECT * FROM upload_records
    QUALIFY bool_and(is_record AND 'other' NOT IN kinds AND (is_nested OR kinds = ['number']))
        OVER (PARTITION BY object_path)
), split AS (
    SELECT object_path, record_no, record_key,
        nullif(items[list_position(kinds, 'string')] ->> '$', 'ct') AS label,
        list_where(items, [kind = 'number' FOR kind IN kinds]) AS numbers
    FROM good
)
SELECT object_path, record_no, CAST(generate_subscripts(numbers, 1) AS INTEGER) AS number_no,
    record_key, label, CAST(unnest(numbers) AS DOUBLE) AS figure
FROM split
