-- Flat rows of topic overcloud_kubernetes_service: one per record, decoded with the measurement's
-- declared types (integers only for bigint columns, any number for doubles).
SELECT
  CASE WHEN json_type(j, '$.timestamp') IN ('BIGINT', 'UBIGINT')
        AND abs(TRY_CAST(j->>'$.timestamp' AS BIGINT)) < 9000000000000
       THEN to_timestamp(TRY_CAST(j->>'$.timestamp' AS BIGINT)) END AS timestamp,
  CASE WHEN json_type(j, '$.name') = 'VARCHAR' THEN j->>'$.name' END AS name,
  CASE WHEN json_type(j, '$.tags') = 'OBJECT' THEN j->'$.tags'->>'namespace' END AS namespace,
  CASE WHEN json_type(j, '$.tags') = 'OBJECT' THEN j->'$.tags'->>'service_name' END AS service_name,
  CASE WHEN json_type(j, '$.fields.created') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(j->>'$.fields.created' AS BIGINT) END AS created,
  CASE WHEN json_type(j, '$.fields.generation') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(j->>'$.fields.generation' AS BIGINT) END AS generation,
  CASE WHEN json_type(j, '$.fields.port') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(j->>'$.fields.port' AS BIGINT) END AS port,
  CASE WHEN json_type(j, '$.fields.target_port') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(j->>'$.fields.target_port' AS BIGINT) END AS target_port
FROM (
  SELECT CASE WHEN json_valid(value) AND json_type(value::JSON) = 'OBJECT'
              THEN value::JSON END AS j
  FROM metric_messages
  WHERE topic = 'overcloud_kubernetes_service'
) AS records
