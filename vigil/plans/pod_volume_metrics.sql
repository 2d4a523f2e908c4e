-- Flat rows of topic overcloud_kubernetes_pod_volume: one per record, decoded with the measurement's
-- declared types (integers only for bigint columns, any number for doubles).
SELECT
  CASE WHEN json_type(j, '$.timestamp') IN ('BIGINT', 'UBIGINT')
        AND abs(TRY_CAST(j->>'$.timestamp' AS BIGINT)) < 9000000000000
       THEN to_timestamp(TRY_CAST(j->>'$.timestamp' AS BIGINT)) END AS timestamp,
  CASE WHEN json_type(j, '$.tags') = 'OBJECT' THEN j->'$.tags'->>'host' END AS host,
  CASE WHEN json_type(j, '$.name') = 'VARCHAR' THEN j->>'$.name' END AS name,
  CASE WHEN json_type(j, '$.tags') = 'OBJECT' THEN j->'$.tags'->>'pod_name' END AS pod_name,
  CASE WHEN json_type(j, '$.tags') = 'OBJECT' THEN j->'$.tags'->>'namespace' END AS namespace,
  CASE WHEN json_type(j, '$.tags') = 'OBJECT' THEN j->'$.tags'->>'volume_name' END AS volume_name,
  CASE WHEN json_type(j, '$.fields.available_bytes') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(j->>'$.fields.available_bytes' AS BIGINT) END AS available_bytes,
  CASE WHEN json_type(j, '$.fields.capacity_bytes') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(j->>'$.fields.capacity_bytes' AS BIGINT) END AS capacity_bytes,
  CASE WHEN json_type(j, '$.fields.used_bytes') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(j->>'$.fields.used_bytes' AS BIGINT) END AS used_bytes
FROM (
  SELECT CASE WHEN json_valid(value) AND json_type(value::JSON) = 'OBJECT'
              THEN value::JSON END AS j
  FROM metric_messages
  WHERE topic = 'overcloud_kubernetes_pod_volume'
) AS records
