WITH readable AS (
    SELECT object_path, string_split(object_path, '/') AS p FROM old_uploads
    WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' END
        AND object_path NOT IN (
            SELECT object_path FROM upload_records
            WHERE NOT (is_record AND 'other' NOT IN kinds AND (is_nested OR kinds = ['number'])))
), runs AS (
    SELECT object_path, [p[1], left(p[2], -19), p[3]] AS series,
        try_strptime(right(p[2], 19), '%d-%m-%Y_%H:%M:%S') AS started
    FROM readable
    WHERE len(p) = 3 AND regexp_full_match(right(p[2], 19), '\d\d-\d\d-\d{4}_\d\d:\d\d:\d\d')
), reruns AS (
    SELECT object_path, lag(object_path) OVER (PARTITION BY series ORDER BY started) AS previous_path
    FROM runs WHERE started IS NOT NULL QUALIFY previous_path IS NOT NULL
), figures AS (
    SELECT object_path AS path, record_key, coalesce(label, '') AS label, number_no,
        arg_max(figure, record_no) AS figure
    FROM parse_old_uploads GROUP BY 1, 2, 3, 4
), earlier AS (
    SELECT * EXCLUDE (path, figure), figure AS old_figure
    FROM reruns JOIN figures ON path = previous_path
), later AS (
    SELECT * EXCLUDE (path, figure), figure AS new_figure
    FROM reruns JOIN figures ON path = object_path
)
SELECT object_path, record_key, label, number_no, previous_path,
    CASE WHEN old_figure IS NULL THEN 'added' WHEN new_figure IS NULL THEN 'removed'
        ELSE 'changed' END AS outcome,
    old_figure, new_figure
FROM earlier FULL JOIN later USING (object_path, previous_path, record_key, label, number_no)
WHERE old_figure IS DISTINCT FROM new_figure
