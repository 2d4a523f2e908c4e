-- Flat rows of topic overcloud_cpu: one per record, decoded with the measurement's
-- declared types (integers only for bigint columns, any number for doubles).
SELECT
  CASE WHEN json_type(j, '$.timestamp') IN ('BIGINT', 'UBIGINT')
        AND abs(TRY_CAST(j->>'$.timestamp' AS BIGINT)) < 9000000000000
       THEN to_timestamp(TRY_CAST(j->>'$.timestamp' AS BIGINT)) END AS timestamp,
  CASE WHEN json_type(j, '$.tags') = 'OBJECT' THEN j->'$.tags'->>'host' END AS host,
  CASE WHEN json_type(j, '$.name') = 'VARCHAR' THEN j->>'$.name' END AS name,
  CASE WHEN json_type(j, '$.tags') = 'OBJECT' THEN j->'$.tags'->>'cpu' END AS cpu,
  CASE WHEN json_type(j, '$.fields.usage_system') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
       THEN CAST(round(TRY_CAST(j->>'$.fields.usage_system' AS DECIMAL(38, 18)), 2) AS DOUBLE) END AS usage_system,
  CASE WHEN json_type(j, '$.fields.usage_user') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
       THEN CAST(round(TRY_CAST(j->>'$.fields.usage_user' AS DECIMAL(38, 18)), 2) AS DOUBLE) END AS usage_user,
  CASE WHEN json_type(j, '$.fields.usage_steal') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
       THEN CAST(round(TRY_CAST(j->>'$.fields.usage_steal' AS DECIMAL(38, 18)), 2) AS DOUBLE) END AS usage_steal,
  CASE WHEN json_type(j, '$.fields.usage_softirq') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
       THEN CAST(round(TRY_CAST(j->>'$.fields.usage_softirq' AS DECIMAL(38, 18)), 2) AS DOUBLE) END AS usage_softirq,
  CASE WHEN json_type(j, '$.fields.usage_nice') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
       THEN CAST(round(TRY_CAST(j->>'$.fields.usage_nice' AS DECIMAL(38, 18)), 2) AS DOUBLE) END AS usage_nice,
  CASE WHEN json_type(j, '$.fields.usage_irq') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
       THEN CAST(round(TRY_CAST(j->>'$.fields.usage_irq' AS DECIMAL(38, 18)), 2) AS DOUBLE) END AS usage_irq,
  CASE WHEN json_type(j, '$.fields.usage_iowait') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
       THEN CAST(round(TRY_CAST(j->>'$.fields.usage_iowait' AS DECIMAL(38, 18)), 2) AS DOUBLE) END AS usage_iowait,
  CASE WHEN json_type(j, '$.fields.usage_idle') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
       THEN CAST(round(TRY_CAST(j->>'$.fields.usage_idle' AS DECIMAL(38, 18)), 2) AS DOUBLE) END AS usage_idle,
  CASE WHEN json_type(j, '$.fields.usage_guest') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
       THEN CAST(round(TRY_CAST(j->>'$.fields.usage_guest' AS DECIMAL(38, 18)), 2) AS DOUBLE) END AS usage_guest,
  CASE WHEN json_type(j, '$.fields.usage_guest_nice') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
       THEN CAST(round(TRY_CAST(j->>'$.fields.usage_guest_nice' AS DECIMAL(38, 18)), 2) AS DOUBLE) END AS usage_guest_nice
FROM (
  SELECT CASE WHEN json_valid(value) AND json_type(value::JSON) = 'OBJECT'
              THEN value::JSON END AS j
  FROM metric_messages
  WHERE topic = 'overcloud_cpu'
) AS records
