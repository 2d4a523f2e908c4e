-- Least-squares memory trend per container series (hours since 2026-01-01), extrapolated
-- six hours past the last sample.
WITH s AS (
  SELECT name,
         to_json(list_sort(list_filter(map_entries(labels), lambda e: e.value <> ''))) AS series,
         nullif(labels['namespace'], '') AS namespace, nullif(labels['pod_name'], '') AS pod_name,
         nullif(labels['container_name'], '') AS container_name, ts, max(value) AS value
  FROM metric_samples
  WHERE name = 'kubernetes_pod_container_memory_usage_bytes' AND lower(CAST(value AS VARCHAR)) NOT LIKE '%nan%'
  GROUP BY ALL
), p AS (
  SELECT *, (epoch_us(ts) - epoch_us(TIMESTAMPTZ '2026-01-01 00:00:00+00')) / 3.6e9 AS t FROM s
), a AS (
  SELECT name, series, namespace, pod_name, container_name, count(*) AS n,
         regr_slope(value, t) AS b, regr_intercept(value, t) AS i, avg(value) AS mean_v,
         max(ts) AS last_ts, arg_max(value, ts) AS last_value
  FROM p GROUP BY ALL
)
SELECT name, series, namespace, pod_name, container_name, n AS samples, last_ts, last_value,
       coalesce(b, 0.0) AS slope_per_hour, last_ts + INTERVAL 6 HOUR AS forecast_ts,
       CASE WHEN b IS NULL THEN mean_v
            ELSE i + b * ((epoch_us(last_ts) - epoch_us(TIMESTAMPTZ '2026-01-01 00:00:00+00')) / 3.6e9 + 6.0) END
         AS forecast_value
FROM a
