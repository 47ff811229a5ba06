SELECT *, nullif(substr(transmitterid, 2, 1), '') AS digit_2
FROM detections
WHERE "timestamp" BETWEEN TIMESTAMP '2025-03-10 00:00:00' AND TIMESTAMP '2025-03-11 00:00:00'
