-- Flat rows of topic overcloud_kubernetes_daemonset: one per record, decoded with the measurement's
-- declared types (integers only for bigint columns, any number for doubles).
SELECT
  CASE WHEN json_type(j, '$.timestamp') IN ('BIGINT', 'UBIGINT')
        AND abs(TRY_CAST(j->>'$.timestamp' AS BIGINT)) < 9000000000000
       THEN to_timestamp(TRY_CAST(j->>'$.timestamp' AS BIGINT)) END AS timestamp,
  CASE WHEN json_type(j, '$.name') = 'VARCHAR' THEN j->>'$.name' END AS name,
  CASE WHEN json_type(j, '$.tags') = 'OBJECT' THEN j->'$.tags'->>'namespace' END AS namespace,
  CASE WHEN json_type(j, '$.tags') = 'OBJECT' THEN j->'$.tags'->>'daemonset_name' END AS daemonset_name,
  CASE WHEN json_type(j, '$.fields.created') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(j->>'$.fields.created' AS BIGINT) END AS created,
  CASE WHEN json_type(j, '$.fields.generation') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(j->>'$.fields.generation' AS BIGINT) END AS generation,
  CASE WHEN json_type(j, '$.fields.number_available') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(j->>'$.fields.number_available' AS BIGINT) END AS number_available,
  CASE WHEN json_type(j, '$.fields.number_unavailable') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(j->>'$.fields.number_unavailable' AS BIGINT) END AS number_unavailable,
  CASE WHEN json_type(j, '$.fields.desired_number_scheduled') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(j->>'$.fields.desired_number_scheduled' AS BIGINT) END AS desired_number_scheduled,
  CASE WHEN json_type(j, '$.fields.number_misscheduled') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(j->>'$.fields.number_misscheduled' AS BIGINT) END AS number_misscheduled,
  CASE WHEN json_type(j, '$.fields.number_ready') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(j->>'$.fields.number_ready' AS BIGINT) END AS number_ready,
  CASE WHEN json_type(j, '$.fields.updated_number_scheduled') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(j->>'$.fields.updated_number_scheduled' AS BIGINT) END AS updated_number_scheduled,
  CASE WHEN json_type(j, '$.fields.current_number_scheduled') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(j->>'$.fields.current_number_scheduled' AS BIGINT) END AS current_number_scheduled
FROM (
  SELECT CASE WHEN json_valid(value) AND json_type(value::JSON) = 'OBJECT'
              THEN value::JSON END AS j
  FROM metric_messages
  WHERE topic = 'overcloud_kubernetes_daemonset'
) AS records
