SELECT transmitterid, numberofdecodings, receiverid, CAST(rssi AS BIGINT) AS rssi, "timestamp",
       date_diff('microsecond', min("timestamp") OVER w, max("timestamp") OVER w) / 1e6 AS time_window,
       CAST(max(rssi) OVER w AS BIGINT) AS max_rssi,
       CAST(coalesce(sum(numberofdecodings) OVER w, 0) AS BIGINT) AS nb_counts
FROM detections
WINDOW w AS (PARTITION BY transmitterid)
