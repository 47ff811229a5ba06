SELECT * FROM (
SELECT time_bucket(INTERVAL '60 minutes', "timestamp", TIMESTAMP '1970-01-01 00:00:00') AS period_start, transmitterid,
       count(*) AS rows,
       CAST(coalesce(sum(numberofdecodings), 0) AS BIGINT) AS nb_counts,
       CAST(max(rssi) AS BIGINT) AS max_rssi,
       date_diff('microsecond', min("timestamp"), max("timestamp")) / 1e6 AS time_window
FROM detections
WHERE "timestamp" IS NOT NULL
GROUP BY 1, 2
)
WHERE period_start + INTERVAL 60 MINUTE <= (SELECT max("timestamp") FROM detections) - INTERVAL 60 MINUTE
