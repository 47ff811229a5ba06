SELECT min("timestamp") AS min_ts, max("timestamp") AS max_ts,
       count(*) AS rows, count(*) FILTER (WHERE "timestamp" IS NULL) AS null_ts
FROM detections
