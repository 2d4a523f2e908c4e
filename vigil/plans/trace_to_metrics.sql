-- Each span with its pod's transmit rate (70 s counter rate summed over the pod's series)
-- at the last one-minute step at or before its start, from 06:00 to 12:00 on 2026-05-04.
WITH flat AS (
  SELECT traceID AS trace_id, spanID AS span_id,
         coalesce(nullif(parentSpanID, ''),
                  nullif(list_filter("references", lambda r: r.refType = 'CHILD_OF')[1].spanID, '')) AS parent_span_id,
         process.serviceName AS service, operationName AS operation,
         make_timestamp(startTime) AS start_ts, duration AS duration_us,
         tags AS tag_list, process.tags AS ptag_list, len(logs) AS log_events
  FROM span_docs
), spans AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY trace_id, span_id
              ORDER BY duration_us DESC, operation DESC, start_ts DESC, parent_span_id DESC, service DESC) AS rn
    FROM flat) WHERE rn = 1
), s AS (
  SELECT name,
         to_json(list_sort(list_filter(map_entries(labels), lambda e: e.value <> ''))) AS series,
         nullif(labels['namespace'], '') AS namespace, nullif(labels['pod_name'], '') AS pod_name,
         epoch_us(ts) AS us, max(value) AS value
  FROM metric_samples
  WHERE name = 'kubernetes_pod_network_tx_bytes' AND lower(CAST(value AS VARCHAR)) NOT LIKE '%nan%'
  GROUP BY ALL
), p AS (
  SELECT *, lag(value) OVER w AS prev_value, lag(us) OVER w AS prev_us
  FROM s WINDOW w AS (PARTITION BY name, series, namespace, pod_name ORDER BY us)
), steps AS (
  SELECT epoch_us(TIMESTAMPTZ '2026-05-04 06:00:00+00') + k * 60000000 AS t FROM range(0, 361) r(k)
), g AS (
  SELECT name, series, namespace, pod_name, t, count(*) AS n,
         arg_min(value, us) AS first_v, arg_max(value, us) AS last_v, min(us) AS t_first, max(us) AS t_last,
         sum(CASE WHEN prev_us > t - 70000000 AND value < prev_value THEN prev_value ELSE 0 END) AS resets
  FROM p JOIN steps ON p.us > steps.t - 70000000 AND p.us <= steps.t
  GROUP BY name, series, namespace, pod_name, t
  HAVING count(*) >= 2
), r AS (
  SELECT *, last_v - first_v + resets AS delta, (t_last - t_first) / 1e6 AS span,
         (t_first - (t - 70000000)) / 1e6 AS head0, (t - t_last) / 1e6 AS tail0
  FROM g
), e AS (SELECT *, span / (n - 1) AS gap FROM r),
h AS (
  SELECT *, CASE WHEN head0 >= 1.1 * gap THEN gap / 2 ELSE head0 END AS head1,
            CASE WHEN tail0 >= 1.1 * gap THEN gap / 2 ELSE tail0 END AS tail
  FROM e
), rate AS (
  SELECT pod_name, t,
         sum(delta * (span + CASE WHEN delta > 0 AND first_v >= 0 THEN least(head1, span * first_v / delta)
                                  ELSE head1 END + tail) / span / 70.0) AS tx_rate
  FROM h GROUP BY ALL
), sp AS (
  SELECT trace_id, span_id, service, start_ts,
         map_from_entries(list_transform(list_filter(ptag_list, lambda x, i: x.key IS NOT NULL AND NOT list_contains(list_transform(list_slice(ptag_list, i + 1, len(ptag_list)), lambda y: y.key), x.key)), lambda x: {'key': x.key, 'value': x.value}))['k8s.namespace.name'] AS namespace, map_from_entries(list_transform(list_filter(ptag_list, lambda x, i: x.key IS NOT NULL AND NOT list_contains(list_transform(list_slice(ptag_list, i + 1, len(ptag_list)), lambda y: y.key), x.key)), lambda x: {'key': x.key, 'value': x.value}))['hostname'] AS pod,
         epoch_us(start_ts) - epoch_us(TIMESTAMPTZ '2026-05-04 06:00:00+00') AS rel
  FROM spans
), sk AS (
  SELECT *, CASE WHEN rel >= 0 AND rel <= 21600000000
                 THEN epoch_us(TIMESTAMPTZ '2026-05-04 06:00:00+00') + (rel // 60000000) * 60000000 END AS t
  FROM sp
)
SELECT sk.trace_id, sk.span_id, sk.service, make_timestamp(sk.t) AS step_ts,
       rate.tx_rate
FROM sk LEFT JOIN rate ON rate.pod_name = sk.pod AND rate.t = sk.t
WHERE sk.t IS NOT NULL
