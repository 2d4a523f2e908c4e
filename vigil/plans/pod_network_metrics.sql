-- Flat rows of topic overcloud_kubernetes_pod_network: one per record, decoded with the measurement's
-- declared types (integers only for bigint columns, any number for doubles).
SELECT
  CASE WHEN json_type(j, '$.timestamp') IN ('BIGINT', 'UBIGINT')
        AND abs(TRY_CAST(j->>'$.timestamp' AS BIGINT)) < 9000000000000
       THEN to_timestamp(TRY_CAST(j->>'$.timestamp' AS BIGINT)) END AS timestamp,
  CASE WHEN json_type(j, '$.tags') = 'OBJECT' THEN j->'$.tags'->>'host' END AS host,
  CASE WHEN json_type(j, '$.name') = 'VARCHAR' THEN j->>'$.name' END AS name,
  CASE WHEN json_type(j, '$.tags') = 'OBJECT' THEN j->'$.tags'->>'pod_name' END AS pod_name,
  CASE WHEN json_type(j, '$.tags') = 'OBJECT' THEN j->'$.tags'->>'namespace' END AS namespace,
  CASE WHEN json_type(j, '$.fields.rx_bytes') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(j->>'$.fields.rx_bytes' AS BIGINT) END AS rx_bytes,
  CASE WHEN json_type(j, '$.fields.rx_errors') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(j->>'$.fields.rx_errors' AS BIGINT) END AS rx_errors,
  CASE WHEN json_type(j, '$.fields.tx_bytes') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(j->>'$.fields.tx_bytes' AS BIGINT) END AS tx_bytes,
  CASE WHEN json_type(j, '$.fields.tx_errors') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(j->>'$.fields.tx_errors' AS BIGINT) END AS tx_errors
FROM (
  SELECT CASE WHEN json_valid(value) AND json_type(value::JSON) = 'OBJECT'
              THEN value::JSON END AS j
  FROM metric_messages
  WHERE topic = 'overcloud_kubernetes_pod_network'
) AS records
