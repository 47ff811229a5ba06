WITH per_id AS (
  SELECT transmitterid, count(*) AS n FROM detections WHERE transmitterid IS NOT NULL GROUP BY 1
)
SELECT lower(trim(transmitterid)) AS canonical, list_sort(list(transmitterid)) AS variants,
       CAST(sum(n) AS BIGINT) AS rows
FROM per_id
GROUP BY 1
HAVING count(*) >= 2
