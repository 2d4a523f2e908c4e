-- Flat rows of topic overcloud_net: one per record, decoded with the measurement's
-- declared types (integers only for bigint columns, any number for doubles).
SELECT
  CASE WHEN json_type(j, '$.timestamp') IN ('BIGINT', 'UBIGINT')
        AND abs(TRY_CAST(j->>'$.timestamp' AS BIGINT)) < 9000000000000
       THEN to_timestamp(TRY_CAST(j->>'$.timestamp' AS BIGINT)) END AS timestamp,
  CASE WHEN json_type(j, '$.tags') = 'OBJECT' THEN j->'$.tags'->>'host' END AS host,
  CASE WHEN json_type(j, '$.name') = 'VARCHAR' THEN j->>'$.name' END AS name,
  CASE WHEN json_type(j, '$.tags') = 'OBJECT' THEN j->'$.tags'->>'interface' END AS interface,
  CASE WHEN json_type(j, '$.fields.bytes_recv') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(j->>'$.fields.bytes_recv' AS BIGINT) END AS bytes_recv,
  CASE WHEN json_type(j, '$.fields.bytes_sent') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(j->>'$.fields.bytes_sent' AS BIGINT) END AS bytes_sent,
  CASE WHEN json_type(j, '$.fields.drop_in') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(j->>'$.fields.drop_in' AS BIGINT) END AS drop_in,
  CASE WHEN json_type(j, '$.fields.drop_out') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(j->>'$.fields.drop_out' AS BIGINT) END AS drop_out,
  CASE WHEN json_type(j, '$.fields.err_in') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(j->>'$.fields.err_in' AS BIGINT) END AS err_in,
  CASE WHEN json_type(j, '$.fields.err_out') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(j->>'$.fields.err_out' AS BIGINT) END AS err_out,
  CASE WHEN json_type(j, '$.fields.packets_recv') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(j->>'$.fields.packets_recv' AS BIGINT) END AS packets_recv,
  CASE WHEN json_type(j, '$.fields.packets_sent') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(j->>'$.fields.packets_sent' AS BIGINT) END AS packets_sent
FROM (
  SELECT CASE WHEN json_valid(value) AND json_type(value::JSON) = 'OBJECT'
              THEN value::JSON END AS j
  FROM metric_messages
  WHERE topic = 'overcloud_net'
) AS records
