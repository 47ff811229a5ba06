SELECT transmitterid, nullif(substr(transmitterid, 2, 1), '') AS digit_2,
       coalesce(nullif(substr(transmitterid, 2, 1), '') IN ('2', '6', 'a', 'e'), false) AS private
FROM (SELECT DISTINCT transmitterid FROM detections)
