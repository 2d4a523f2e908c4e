-- Flat rows of topic overcloud_kubernetes_deployment: one per record, decoded with the measurement's
-- declared types (integers only for bigint columns, any number for doubles).
SELECT
  CASE WHEN json_type(j, '$.timestamp') IN ('BIGINT', 'UBIGINT')
        AND abs(TRY_CAST(j->>'$.timestamp' AS BIGINT)) < 9000000000000
       THEN to_timestamp(TRY_CAST(j->>'$.timestamp' AS BIGINT)) END AS timestamp,
  CASE WHEN json_type(j, '$.name') = 'VARCHAR' THEN j->>'$.name' END AS name,
  CASE WHEN json_type(j, '$.tags') = 'OBJECT' THEN j->'$.tags'->>'namespace' END AS namespace,
  CASE WHEN json_type(j, '$.tags') = 'OBJECT' THEN j->'$.tags'->>'deployment_name' END AS deployment_name,
  CASE WHEN json_type(j, '$.tags') = 'OBJECT' THEN j->'$.tags'->>'host' END AS host,
  CASE WHEN json_type(j, '$.fields.created') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(j->>'$.fields.created' AS BIGINT) END AS created,
  CASE WHEN json_type(j, '$.fields.replicas_available') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(j->>'$.fields.replicas_available' AS BIGINT) END AS replicas_available,
  CASE WHEN json_type(j, '$.fields.replicas_unavailable') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(j->>'$.fields.replicas_unavailable' AS BIGINT) END AS replicas_unavailable
FROM (
  SELECT CASE WHEN json_valid(value) AND json_type(value::JSON) = 'OBJECT'
              THEN value::JSON END AS j
  FROM metric_messages
  WHERE topic = 'overcloud_kubernetes_deployment'
) AS records
