WITH ranked AS (
  SELECT transmitterid, receiverid, date_trunc('minute', "timestamp") AS minute,
         row_number() OVER (PARTITION BY transmitterid, date_trunc('minute', "timestamp") ORDER BY rssi DESC, receiverid) AS place
  FROM detections
  WHERE transmitterid IS NOT NULL AND receiverid IS NOT NULL AND rssi <> 127 AND "timestamp" IS NOT NULL
), steps AS (
  SELECT transmitterid, minute, receiverid AS to_receiver, lag(receiverid) OVER w AS from_receiver, lag(minute) OVER w AS before
  FROM ranked WHERE place = 1
  WINDOW w AS (PARTITION BY transmitterid ORDER BY minute)
)
SELECT from_receiver, to_receiver, count(*) AS moves, count(DISTINCT transmitterid) AS transmitters
FROM steps WHERE from_receiver <> to_receiver AND minute - before <= INTERVAL 30 MINUTES
GROUP BY from_receiver, to_receiver
