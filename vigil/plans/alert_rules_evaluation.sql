-- Both alert rules on one grid: the union of their alert rows.
SELECT * FROM (
WITH s AS (
  SELECT name,
         to_json(list_sort(list_filter(map_entries(labels), lambda e: e.value <> ''))) AS series,
         coalesce(labels['instance'], '') AS instance, coalesce(labels['job'], '') AS job,
         epoch_us(ts) AS us, value
  FROM metric_samples
  WHERE name = 'up' AND true
), d AS (
  SELECT name, series, instance, job, us, max(value) AS value FROM s GROUP BY ALL
), steps AS (
  SELECT k, epoch_us(TIMESTAMPTZ '2026-05-04 00:00:00+00') + k * 60000000 AS t FROM range(0, 1441) r(k)
), v AS (
  SELECT series, instance, job, k, t, arg_max(value, us) AS value
  FROM d JOIN steps ON d.us > steps.t - 300000000 AND d.us <= steps.t
  GROUP BY name, series, instance, job, k, t
), held AS (
  SELECT *, k - row_number() OVER (PARTITION BY series ORDER BY k) AS run FROM v WHERE value = 0
), runs AS (
  SELECT *, min(k) OVER (PARTITION BY series, run) AS since FROM held
)
SELECT 'HostDown' AS alert, series, make_timestamp(t) AS ts,
       make_timestamp(epoch_us(TIMESTAMPTZ '2026-05-04 00:00:00+00') + since * 60000000) AS active_since,
       CASE WHEN (k - since) * 60000000 >= 300000000 THEN 'firing' ELSE 'pending' END AS state,
       'high' AS severity, 'Instance ' || instance || ' down' AS summary, instance || ' of job ' || job || ' has been down for more than 5 minutes.' AS description
FROM runs
) UNION ALL SELECT * FROM (
WITH s AS (
  SELECT name,
         to_json(list_sort(list_filter(map_entries(labels), lambda e: e.value <> ''))) AS series,
         coalesce(labels['instance'], '') AS instance, coalesce(labels['job'], '') AS job,
         epoch_us(ts) AS us, value
  FROM metric_samples
  WHERE name = 'disk_used_percent' AND coalesce(labels['job'], '') = 'telegraf' AND coalesce(labels['path'], '') = '/'
), d AS (
  SELECT name, series, instance, job, us, max(value) AS value FROM s GROUP BY ALL
), steps AS (
  SELECT k, epoch_us(TIMESTAMPTZ '2026-05-04 00:00:00+00') + k * 60000000 AS t FROM range(0, 1441) r(k)
), v AS (
  SELECT series, instance, job, k, t, arg_max(value, us) AS value
  FROM d JOIN steps ON d.us > steps.t - 300000000 AND d.us <= steps.t
  GROUP BY name, series, instance, job, k, t
), held AS (
  SELECT *, k - row_number() OVER (PARTITION BY series ORDER BY k) AS run FROM v WHERE lower(CAST(value AS VARCHAR)) NOT LIKE '%nan%' AND value > 70
), runs AS (
  SELECT *, min(k) OVER (PARTITION BY series, run) AS since FROM held
)
SELECT 'DiskSpaceUsage' AS alert, series, make_timestamp(t) AS ts,
       make_timestamp(epoch_us(TIMESTAMPTZ '2026-05-04 00:00:00+00') + since * 60000000) AS active_since,
       CASE WHEN (k - since) * 60000000 >= 60000000 THEN 'firing' ELSE 'pending' END AS state,
       'critical' AS severity, 'Instance ' || instance || ' has low disk' AS summary, instance || ' of job ' || job || ' has been running out of disk space.' AS description
FROM runs
)
