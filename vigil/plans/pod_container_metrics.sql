-- Flat rows of topic overcloud_kubernetes_pod_container: one per record, decoded with the measurement's
-- declared types (integers only for bigint columns, any number for doubles).
SELECT
  CASE WHEN json_type(j, '$.timestamp') IN ('BIGINT', 'UBIGINT')
        AND abs(TRY_CAST(j->>'$.timestamp' AS BIGINT)) < 9000000000000
       THEN to_timestamp(TRY_CAST(j->>'$.timestamp' AS BIGINT)) END AS timestamp,
  CASE WHEN json_type(j, '$.tags') = 'OBJECT' THEN j->'$.tags'->>'host' END AS host,
  CASE WHEN json_type(j, '$.name') = 'VARCHAR' THEN j->>'$.name' END AS name,
  CASE WHEN json_type(j, '$.tags') = 'OBJECT' THEN j->'$.tags'->>'pod_name' END AS pod_name,
  CASE WHEN json_type(j, '$.tags') = 'OBJECT' THEN j->'$.tags'->>'namespace' END AS namespace,
  CASE WHEN json_type(j, '$.tags') = 'OBJECT' THEN j->'$.tags'->>'container_name' END AS container_name,
  CASE WHEN json_type(j, '$.fields.cpu_usage_nanocores') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(j->>'$.fields.cpu_usage_nanocores' AS BIGINT) END AS cpu_usage_nanocores,
  CASE WHEN json_type(j, '$.fields.cpu_usage_core_nanoseconds') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(j->>'$.fields.cpu_usage_core_nanoseconds' AS BIGINT) END AS cpu_usage_core_nanoseconds,
  CASE WHEN json_type(j, '$.fields.memory_usage_bytes') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(j->>'$.fields.memory_usage_bytes' AS BIGINT) END AS memory_usage_bytes,
  CASE WHEN json_type(j, '$.fields.memory_working_set_bytes') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(j->>'$.fields.memory_working_set_bytes' AS BIGINT) END AS memory_working_set_bytes,
  CASE WHEN json_type(j, '$.fields.memory_rss_bytes') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(j->>'$.fields.memory_rss_bytes' AS BIGINT) END AS memory_rss_bytes,
  CASE WHEN json_type(j, '$.fields.memory_page_faults') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(j->>'$.fields.memory_page_faults' AS BIGINT) END AS memory_page_faults,
  CASE WHEN json_type(j, '$.fields.memory_major_page_faults') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(j->>'$.fields.memory_major_page_faults' AS BIGINT) END AS memory_major_page_faults,
  CASE WHEN json_type(j, '$.fields.rootfs_available_bytes') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(j->>'$.fields.rootfs_available_bytes' AS BIGINT) END AS rootfs_available_bytes,
  CASE WHEN json_type(j, '$.fields.rootfs_capacity_bytes') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(j->>'$.fields.rootfs_capacity_bytes' AS BIGINT) END AS rootfs_capacity_bytes,
  CASE WHEN json_type(j, '$.fields.rootfs_used_bytes') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(j->>'$.fields.rootfs_used_bytes' AS BIGINT) END AS rootfs_used_bytes,
  CASE WHEN json_type(j, '$.fields.logsfs_available_bytes') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(j->>'$.fields.logsfs_available_bytes' AS BIGINT) END AS logsfs_available_bytes,
  CASE WHEN json_type(j, '$.fields.logsfs_capacity_bytes') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(j->>'$.fields.logsfs_capacity_bytes' AS BIGINT) END AS logsfs_capacity_bytes,
  CASE WHEN json_type(j, '$.fields.logsfs_used_bytes') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(j->>'$.fields.logsfs_used_bytes' AS BIGINT) END AS logsfs_used_bytes
FROM (
  SELECT CASE WHEN json_valid(value) AND json_type(value::JSON) = 'OBJECT'
              THEN value::JSON END AS j
  FROM metric_messages
  WHERE topic = 'overcloud_kubernetes_pod_container'
) AS records
