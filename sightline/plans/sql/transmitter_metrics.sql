SELECT transmitterid,
       CAST(coalesce(sum(numberofdecodings), 0) AS BIGINT) AS nb_counts,
       min("timestamp") AS min_time, max("timestamp") AS max_time,
       date_diff('microsecond', min("timestamp"), max("timestamp")) / 1e6 AS time_window,
       CAST(max(rssi) AS BIGINT) AS max_rssi
FROM detections
WHERE "timestamp" BETWEEN TIMESTAMP '2025-03-10 00:00:00' AND TIMESTAMP '2025-03-11 00:00:00'
GROUP BY transmitterid
