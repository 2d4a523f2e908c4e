-- Flat rows of topic overcloud_disk: one per record, decoded with the measurement's
-- declared types (integers only for bigint columns, any number for doubles).
SELECT
  CASE WHEN json_type(j, '$.timestamp') IN ('BIGINT', 'UBIGINT')
        AND abs(TRY_CAST(j->>'$.timestamp' AS BIGINT)) < 9000000000000
       THEN to_timestamp(TRY_CAST(j->>'$.timestamp' AS BIGINT)) END AS timestamp,
  CASE WHEN json_type(j, '$.tags') = 'OBJECT' THEN j->'$.tags'->>'host' END AS host,
  CASE WHEN json_type(j, '$.name') = 'VARCHAR' THEN j->>'$.name' END AS name,
  CASE WHEN json_type(j, '$.fields.used_percent') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
       THEN CAST(round(TRY_CAST(j->>'$.fields.used_percent' AS DECIMAL(38, 18)), 2) AS DOUBLE) END AS used_percent
FROM (
  SELECT CASE WHEN json_valid(value) AND json_type(value::JSON) = 'OBJECT'
              THEN value::JSON END AS j
  FROM metric_messages
  WHERE topic = 'overcloud_disk'
) AS records
