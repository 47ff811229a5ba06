SELECT * FROM detections WHERE "timestamp" BETWEEN TIMESTAMP '2025-03-10 11:00:00' AND TIMESTAMP '2025-03-10 12:00:00'
