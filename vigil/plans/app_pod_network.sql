-- Transmit and negated receive rates of file-server pods over a 240 s range.
WITH s AS (
  SELECT name,
         to_json(list_sort(list_filter(map_entries(labels), lambda e: e.value <> ''))) AS series,
         coalesce(labels['host'], '') AS host, coalesce(labels['pod_name'], '') AS pod_name,
         epoch_us(ts) AS us, max(value) AS value
  FROM metric_samples
  WHERE name IN ('kubernetes_pod_network_tx_bytes', 'kubernetes_pod_network_rx_bytes')
    AND lower(CAST(value AS VARCHAR)) NOT LIKE '%nan%' AND regexp_full_match(coalesce(labels['pod_name'], ''), 'file-server.*')
  GROUP BY ALL
), p AS (
  SELECT *, lag(value) OVER w AS prev_value, lag(us) OVER w AS prev_us
  FROM s WINDOW w AS (PARTITION BY name, series, host, pod_name ORDER BY us)
), steps AS (
  SELECT epoch_us(TIMESTAMPTZ '2026-05-04 06:00:00+00') + k * 60000000 AS t FROM range(0, 361) r(k)
), g AS (
  SELECT name, series, host, pod_name, t, count(*) AS n,
         arg_min(value, us) AS first_v, arg_max(value, us) AS last_v,
         min(us) AS t_first, max(us) AS t_last,
         sum(CASE WHEN prev_us > t - 240000000 AND value < prev_value THEN prev_value ELSE 0 END) AS resets
  FROM p JOIN steps ON p.us > steps.t - 240000000 AND p.us <= steps.t
  GROUP BY name, series, host, pod_name, t
  HAVING count(*) >= 2
), r AS (
  SELECT *, last_v - first_v + resets AS delta, (t_last - t_first) / 1e6 AS span,
         (t_first - (t - 240000000)) / 1e6 AS head0, (t - t_last) / 1e6 AS tail0
  FROM g
), e AS (SELECT *, span / (n - 1) AS gap FROM r),
h AS (
  SELECT *, CASE WHEN head0 >= 1.1 * gap THEN gap / 2 ELSE head0 END AS head1,
            CASE WHEN tail0 >= 1.1 * gap THEN gap / 2 ELSE tail0 END AS tail
  FROM e
), rate AS (
  SELECT *, delta * (span + CASE WHEN delta > 0 AND first_v >= 0 THEN least(head1, span * first_v / delta)
                                 ELSE head1 END + tail) / span / (240000000 / 1e6) AS v
  FROM h
)
SELECT CASE WHEN name = 'kubernetes_pod_network_rx_bytes' THEN 'rx' ELSE 'tx' END AS direction,
       host || ' - ' || pod_name AS legend, series, make_timestamp(t) AS ts,
       CASE WHEN name = 'kubernetes_pod_network_rx_bytes' THEN -v ELSE v END AS value
FROM rate
