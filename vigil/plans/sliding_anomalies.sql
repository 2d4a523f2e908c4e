-- Sliding 120 s windows every 10 s: z-score of the latest sample against the window.
WITH s AS (
  SELECT name,
         to_json(list_sort(list_filter(map_entries(labels), lambda e: e.value <> ''))) AS series,
         epoch_us(ts) AS us, max(value) AS value
  FROM metric_samples
  WHERE name = 'kubernetes_pod_container_memory_usage_bytes' AND lower(CAST(value AS VARCHAR)) NOT LIKE '%nan%'
  GROUP BY ALL
), x AS (
  SELECT s.*, unnest(range(((us // 10000000) - 11) * 10000000, (us // 10000000) * 10000000 + 1, 10000000)) AS ws
  FROM s
), g AS (
  SELECT name, series, ws, count(*) AS n, avg(value) AS mean, stddev_pop(value) AS stddev,
         arg_max(value, us) AS latest
  FROM x GROUP BY ALL
)
SELECT name, series, make_timestamp(ws) AS window_start, n, mean, stddev, latest,
       CASE WHEN stddev <> 0 THEN abs(latest - mean) / stddev END AS score,
       coalesce(CASE WHEN stddev <> 0 THEN abs(latest - mean) / stddev END > 2, false) AS flagged
FROM g
