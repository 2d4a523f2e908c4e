-- Rows written per topic and event hour (yyyy-MM-dd-HH, UTC; null without a usable time).
WITH dirs(topic, directory, prefix) AS (
  VALUES
    ('overcloud_cpu', 'cpu', 'over-cpu'),
    ('overcloud_disk', 'disk', 'over-disk'),
    ('overcloud_diskio', 'diskio', 'over-diskio'),
    ('overcloud_kubernetes_daemonset', 'k8s-pod-daemonset', 'over-k8s-pod-daemonset'),
    ('overcloud_kubernetes_deployment', 'k8s-pod-deployment', 'over-k8s-pod-deployment'),
    ('overcloud_kubernetes_pod_container', 'k8s-pod-con', 'over-k8s-pod-con'),
    ('overcloud_kubernetes_pod_network', 'k8s-pod-net', 'over-k8s-pod-net'),
    ('overcloud_kubernetes_pod_volume', 'k8s-pod-vol', 'over-k8s-pod-vol'),
    ('overcloud_kubernetes_service', 'k8s-pod-service', 'over-k8s-pod-service'),
    ('overcloud_kubernetes_statefulset', 'k8s-pod-statefulset', 'over-k8s-pod-statefulset'),
    ('overcloud_mem', 'mem', 'over-mem'),
    ('overcloud_net', 'net', 'over-net'),
    ('overcloud_system', 'system', 'over-system'),
    ('undercloud_diskio', 'diskio', 'under-diskio'),
    ('undercloud_mem', 'mem', 'under-mem'),
    ('undercloud_powerstat_package', 'power', 'under-power'),
    ('undercloud_temp', 'temp', 'under-temp')
), r AS (
  SELECT topic,
         CASE WHEN json_valid(value) AND json_type(value::JSON) = 'OBJECT'
               AND json_type(value::JSON, '$.timestamp') IN ('BIGINT', 'UBIGINT')
               AND abs(TRY_CAST(value::JSON->>'$.timestamp' AS BIGINT)) < 9000000000000
              THEN strftime(to_timestamp(TRY_CAST(value::JSON->>'$.timestamp' AS BIGINT)) AT TIME ZONE 'UTC',
                            '%Y-%m-%d-%H') END AS hour
  FROM metric_messages
)
SELECT topic, directory, prefix, hour, count(*) AS rows
FROM r JOIN dirs USING (topic)
GROUP BY ALL
