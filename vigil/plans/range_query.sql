-- Latest sample within (t - 5 min, t] for every series at each one-minute step.
WITH s AS (
  SELECT name,
         to_json(list_sort(list_filter(map_entries(labels), lambda e: e.value <> ''))) AS series,
         epoch_us(ts) AS us, value
  FROM metric_samples
  WHERE name = 'kubernetes_pod_container_memory_usage_bytes'
), d AS (
  SELECT name, series, us, max(value) AS value FROM s GROUP BY ALL
), steps AS (
  SELECT epoch_us(TIMESTAMPTZ '2026-05-04 06:00:00+00') + k * 60000000 AS t FROM range(0, 361) r(k)
)
SELECT name, series, make_timestamp(t) AS ts, arg_max(value, us) AS value
FROM d JOIN steps ON d.us > steps.t - 300000000 AND d.us <= steps.t
GROUP BY name, series, t
