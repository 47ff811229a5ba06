SELECT CAST(ts AS DATE) AS day, count(*) AS runs,
       CAST(coalesce(sum(rows), 0) AS BIGINT) AS rows,
       count(*) FILTER (WHERE rows = 0) AS empty_runs,
       sum(duration_sec) AS duration_sec
FROM run_audit
GROUP BY 1
