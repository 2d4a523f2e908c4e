-- Flat rows of topic overcloud_diskio: one per record, decoded with the measurement's
-- declared types (integers only for bigint columns, any number for doubles).
SELECT
  CASE WHEN json_type(j, '$.timestamp') IN ('BIGINT', 'UBIGINT')
        AND abs(TRY_CAST(j->>'$.timestamp' AS BIGINT)) < 9000000000000
       THEN to_timestamp(TRY_CAST(j->>'$.timestamp' AS BIGINT)) END AS timestamp,
  CASE WHEN json_type(j, '$.tags') = 'OBJECT' THEN j->'$.tags'->>'host' END AS host,
  CASE WHEN json_type(j, '$.name') = 'VARCHAR' THEN j->>'$.name' END AS name,
  CASE WHEN json_type(j, '$.tags') = 'OBJECT' THEN j->'$.tags'->>'name' END AS device_name,
  CASE WHEN json_type(j, '$.fields.io_time') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(j->>'$.fields.io_time' AS BIGINT) END AS io_time,
  CASE WHEN json_type(j, '$.fields.read_time') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(j->>'$.fields.read_time' AS BIGINT) END AS read_time,
  CASE WHEN json_type(j, '$.fields.reads') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(j->>'$.fields.reads' AS BIGINT) END AS reads,
  CASE WHEN json_type(j, '$.fields.write_time') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(j->>'$.fields.write_time' AS BIGINT) END AS write_time,
  CASE WHEN json_type(j, '$.fields.writes') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(j->>'$.fields.writes' AS BIGINT) END AS writes
FROM (
  SELECT CASE WHEN json_valid(value) AND json_type(value::JSON) = 'OBJECT'
              THEN value::JSON END AS j
  FROM metric_messages
  WHERE topic = 'overcloud_diskio'
) AS records
