WITH known AS (
  SELECT * FROM gateway_feed
  WHERE delivered_at <= TIMESTAMP '2025-03-16 00:00:00' AND transmitterid IS NOT NULL AND "timestamp" IS NOT NULL
), receivers AS (
  SELECT transmitterid, receiverid, row_number() OVER (PARTITION BY transmitterid ORDER BY count(*) DESC, receiverid) AS place
  FROM known WHERE receiverid IS NOT NULL GROUP BY transmitterid, receiverid
)
SELECT k.transmitterid, min("timestamp") AS first_seen, max("timestamp") AS last_seen,
       count(DISTINCT CAST("timestamp" AS DATE)) AS days, count(*) AS detections,
       CAST(coalesce(sum(numberofdecodings), 0) AS BIGINT) AS nb_counts,
       max(CASE WHEN NOT isnan(rssi) THEN CAST(trunc(rssi) AS BIGINT) END) AS max_rssi,
       count(DISTINCT k.receiverid) AS receivers, CAST(any_value(r.receiverid) AS VARCHAR) AS main_receiver
FROM known k LEFT JOIN receivers r ON r.transmitterid = k.transmitterid AND r.place = 1
GROUP BY k.transmitterid
