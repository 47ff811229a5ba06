SELECT watchdog_id, count(*) AS rows, count(DISTINCT transmitterid) AS transmitters,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM enriched_detections
GROUP BY watchdog_id
