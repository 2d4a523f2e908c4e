-- CPU nanocores of file-server pod containers, latest sample within 5 min at each step.
WITH s AS (
  SELECT name,
         to_json(list_sort(list_filter(map_entries(labels), lambda e: e.value <> ''))) AS series,
         nullif(labels['host'], '') AS host, nullif(labels['pod_name'], '') AS pod_name,
         nullif(labels['container_name'], '') AS container_name,
         epoch_us(ts) AS us, value
  FROM metric_samples
  WHERE name = 'kubernetes_pod_container_cpu_usage_nanocores' AND regexp_full_match(coalesce(labels['pod_name'], ''), 'file-server.*')
), d AS (
  SELECT name, series, host, pod_name, container_name, us, max(value) AS value FROM s GROUP BY ALL
), steps AS (
  SELECT epoch_us(TIMESTAMPTZ '2026-05-04 06:00:00+00') + k * 60000000 AS t FROM range(0, 361) r(k)
)
SELECT host, pod_name, container_name, series, make_timestamp(t) AS ts, arg_max(value, us) AS value
FROM d JOIN steps ON d.us > steps.t - 300000000 AND d.us <= steps.t
GROUP BY name, series, host, pod_name, container_name, t
