SELECT transmitterid, numberofdecodings, receiverid, rssi, "timestamp", count(*) AS copies
FROM detections
GROUP BY ALL
HAVING count(*) >= 2
