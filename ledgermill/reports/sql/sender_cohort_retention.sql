WITH sent AS (
    SELECT from_address, day, min(day) OVER (PARTITION BY from_address) AS first_day,
        min(month) OVER (PARTITION BY from_address) AS cohort_month
    FROM dated_txs WHERE from_address IS NOT NULL AND day IS NOT NULL
), cohorts AS (
    SELECT cohort_month, count(DISTINCT from_address) AS cohort_size FROM sent GROUP BY ALL
)
SELECT cohort_month, CAST(date_diff('month', first_day, day) AS INTEGER) AS months_since,
    count(DISTINCT from_address) AS active_senders, cohort_size,
    active_senders / cohort_size AS retention
FROM sent JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
