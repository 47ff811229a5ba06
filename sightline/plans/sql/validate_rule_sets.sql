WITH r AS (
  SELECT rule_set_id, step, op, col, val, json_type(TRY_CAST(val AS JSON)) AS vtype,
         CASE WHEN col IN ('transmitterid', 'receiverid', 'digit_2') THEN 'text'
              WHEN col = 'timestamp' THEN 'time'
              WHEN col IN ('numberofdecodings', 'rssi', 'time_window', 'max_rssi', 'nb_counts') THEN 'number'
         END AS col_kind
  FROM rule_sets
), k AS (
  SELECT *, CASE WHEN vtype IS NULL THEN 'invalid'
                 WHEN vtype = 'NULL' THEN 'null'
                 WHEN vtype = 'ARRAY' THEN 'list'
                 WHEN vtype = 'VARCHAR' THEN CASE WHEN col_kind = 'time'
                      AND TRY_CAST(json_extract_string(val, '$') AS TIMESTAMP) IS NOT NULL THEN 'time' ELSE 'text' END
                 WHEN vtype = 'BOOLEAN' THEN 'bool'
                 WHEN vtype IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                 ELSE 'other' END AS lit_kind
  FROM r
)
SELECT rule_set_id, step,
       CASE WHEN NOT (op IN ('==', '!=', '>', '>=', '<', '<=') OR lower(op) = 'in') THEN 'unknown_operator'
            WHEN col_kind IS NULL THEN 'unknown_column'
            WHEN lower(op) = 'in' AND lit_kind <> 'list' THEN 'not_a_list'
            WHEN op IN ('>', '>=', '<', '<=') AND lit_kind <> col_kind THEN 'type_error'
       END AS problem
FROM k
