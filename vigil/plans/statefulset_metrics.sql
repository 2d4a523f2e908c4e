-- Flat rows of topic overcloud_kubernetes_statefulset: one per record, decoded with the measurement's
-- declared types (integers only for bigint columns, any number for doubles).
SELECT
  CASE WHEN json_type(j, '$.timestamp') IN ('BIGINT', 'UBIGINT')
        AND abs(TRY_CAST(j->>'$.timestamp' AS BIGINT)) < 9000000000000
       THEN to_timestamp(TRY_CAST(j->>'$.timestamp' AS BIGINT)) END AS timestamp,
  CASE WHEN json_type(j, '$.name') = 'VARCHAR' THEN j->>'$.name' END AS name,
  CASE WHEN json_type(j, '$.tags') = 'OBJECT' THEN j->'$.tags'->>'namespace' END AS namespace,
  CASE WHEN json_type(j, '$.tags') = 'OBJECT' THEN j->'$.tags'->>'statefulset_name' END AS statefulset_name,
  CASE WHEN json_type(j, '$.fields.created') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(j->>'$.fields.created' AS BIGINT) END AS created,
  CASE WHEN json_type(j, '$.fields.replicas') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(j->>'$.fields.replicas' AS BIGINT) END AS replicas,
  CASE WHEN json_type(j, '$.fields.replicas_current') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(j->>'$.fields.replicas_current' AS BIGINT) END AS replicas_current,
  CASE WHEN json_type(j, '$.fields.replicas_ready') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(j->>'$.fields.replicas_ready' AS BIGINT) END AS replicas_ready,
  CASE WHEN json_type(j, '$.fields.replicas_updated') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(j->>'$.fields.replicas_updated' AS BIGINT) END AS replicas_updated,
  CASE WHEN json_type(j, '$.fields.spec_replicas') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(j->>'$.fields.spec_replicas' AS BIGINT) END AS spec_replicas
FROM (
  SELECT CASE WHEN json_valid(value) AND json_type(value::JSON) = 'OBJECT'
              THEN value::JSON END AS j
  FROM metric_messages
  WHERE topic = 'overcloud_kubernetes_statefulset'
) AS records
