SELECT date_trunc('hour', "timestamp") AS hour_start,
       count(*) FILTER (WHERE rssi IS NULL) AS null_rssi_rows,
       count(*) AS rows,
       count(DISTINCT CASE WHEN rssi IS NULL THEN receiverid END) AS receivers
FROM detections
WHERE "timestamp" IS NOT NULL
GROUP BY 1
HAVING count(*) FILTER (WHERE rssi IS NULL) > 0
