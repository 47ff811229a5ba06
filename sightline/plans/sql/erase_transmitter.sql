WITH ids AS (
  SELECT 'detections' AS table_name, transmitterid FROM detections
  UNION ALL SELECT 'detection_export', transmitterid FROM detection_export
  UNION ALL SELECT 'gateway_feed', transmitterid FROM gateway_feed
  UNION ALL SELECT 'enriched_detections', transmitterid FROM enriched_detections
), marked AS (
  SELECT *, coalesce(lower(trim(transmitterid, ' ')) = 'c2a5d04e91b7', FALSE) AS gone FROM ids
)
SELECT table_name, count(*) FILTER (gone) AS erased, count(*) FILTER (NOT gone) AS kept,
       coalesce(list_sort(list(DISTINCT transmitterid) FILTER (gone)), []) AS spellings
FROM marked GROUP BY table_name
