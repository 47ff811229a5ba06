SELECT CAST("timestamp" AS DATE) AS day, receiverid,
       count(*) AS rows,
       count(DISTINCT transmitterid) AS transmitters,
       count(*) FILTER (WHERE rssi IS NULL) AS null_rssi_rows,
       count(*) FILTER (WHERE rssi = 127) AS unavailable_rssi_rows,
       CAST(max(CASE WHEN rssi <> 127 THEN rssi END) AS BIGINT) AS max_rssi,
       min("timestamp") AS first_ts,
       max("timestamp") AS last_ts
FROM detections
WHERE "timestamp" IS NOT NULL
GROUP BY 1, 2
