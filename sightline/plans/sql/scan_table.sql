SELECT * FROM detections
