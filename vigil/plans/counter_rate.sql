-- Per-second counter rate over (t - 70 s, t] at each one-minute step, reset-aware,
-- extrapolated to the range edges.
WITH s AS (
  SELECT name,
         to_json(list_sort(list_filter(map_entries(labels), lambda e: e.value <> ''))) AS series,
         epoch_us(ts) AS us, max(value) AS value
  FROM metric_samples
  WHERE name = 'kubernetes_pod_network_tx_bytes' AND lower(CAST(value AS VARCHAR)) NOT LIKE '%nan%'
  GROUP BY ALL
), p AS (
  SELECT *, lag(value) OVER w AS prev_value, lag(us) OVER w AS prev_us
  FROM s WINDOW w AS (PARTITION BY name, series ORDER BY us)
), steps AS (
  SELECT epoch_us(TIMESTAMPTZ '2026-05-04 06:00:00+00') + k * 60000000 AS t FROM range(0, 361) r(k)
), g AS (
  SELECT name, series, t, count(*) AS n,
         arg_min(value, us) AS first_v, arg_max(value, us) AS last_v,
         min(us) AS t_first, max(us) AS t_last,
         sum(CASE WHEN prev_us > t - 70000000 AND value < prev_value THEN prev_value ELSE 0 END) AS resets
  FROM p JOIN steps ON p.us > steps.t - 70000000 AND p.us <= steps.t
  GROUP BY name, series, t
  HAVING count(*) >= 2
), r AS (
  SELECT *, last_v - first_v + resets AS delta,
         (t_last - t_first) / 1e6 AS span,
         (t_first - (t - 70000000)) / 1e6 AS head0,
         (t - t_last) / 1e6 AS tail0
  FROM g
), e AS (
  SELECT *, span / (n - 1) AS gap FROM r
), h AS (
  SELECT *,
         CASE WHEN head0 >= 1.1 * gap THEN gap / 2 ELSE head0 END AS head1,
         CASE WHEN tail0 >= 1.1 * gap THEN gap / 2 ELSE tail0 END AS tail
  FROM e
)
SELECT name, series, make_timestamp(t) AS ts,
       delta * (span + CASE WHEN delta > 0 AND first_v >= 0 THEN least(head1, span * first_v / delta)
                            ELSE head1 END + tail) / span / 70.0 AS value
FROM h
