WITH pieces AS (
    SELECT object_path, string_split(object_path, '/') AS p FROM old_uploads
), runs AS (
    SELECT p[1] AS bucket_name, left(p[2], -19) AS job_name, p[3] AS file_name, object_path,
        try_strptime(right(p[2], 19), '%d-%m-%Y_%H:%M:%S') AS started
    FROM pieces
    WHERE len(p) = 3 AND regexp_full_match(right(p[2], 19), '\d\d-\d\d-\d{4}_\d\d:\d\d:\d\d')
)
SELECT bucket_name, job_name, file_name, count(*) AS run_count,
    arg_max(object_path, started) AS object_path,
    strftime(max(started), '%Y-%m-%d %H:%M:%S') AS run_time,
    max(started) < max(max(started)) OVER (PARTITION BY bucket_name, job_name) AS outdated
FROM runs WHERE started IS NOT NULL
GROUP BY bucket_name, job_name, file_name
