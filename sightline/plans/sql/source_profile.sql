SELECT count(*) AS rows,
       count(DISTINCT transmitterid) AS transmitters,
       count(*) FILTER (WHERE transmitterid IS NULL) AS null_transmitterid,
       count(*) FILTER (WHERE numberofdecodings IS NULL) AS null_numberofdecodings,
       count(*) FILTER (WHERE receiverid IS NULL) AS null_receiverid,
       count(*) FILTER (WHERE rssi IS NULL) AS null_rssi,
       count(*) FILTER (WHERE "timestamp" IS NULL) AS null_timestamp,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM detections)) AS repeated_rows
FROM detections
