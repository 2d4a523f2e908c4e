-- Log lines of the same namespace and pod within an hour before the start or after
-- the end of each failing file-server span (tagged error=true).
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
), f AS (
  SELECT trace_id, span_id, service, operation, start_ts,
         epoch_us(start_ts) - 3600000000 AS lo,
         epoch_us(start_ts) + coalesce(duration_us, 0) + 3600000000 AS hi,
         map_from_entries(list_transform(list_filter(ptag_list, lambda x, i: x.key IS NOT NULL AND NOT list_contains(list_transform(list_slice(ptag_list, i + 1, len(ptag_list)), lambda y: y.key), x.key)), lambda x: {'key': x.key, 'value': x.value})) AS pt, map_from_entries(list_transform(list_filter(tag_list, lambda x, i: x.key IS NOT NULL AND NOT list_contains(list_transform(list_slice(tag_list, i + 1, len(tag_list)), lambda y: y.key), x.key)), lambda x: {'key': x.key, 'value': x.value})) AS tg
  FROM spans WHERE service = 'file-server'
), failing AS (
  SELECT *, pt['k8s.namespace.name'] AS namespace, pt['hostname'] AS pod FROM f
  WHERE tg['error'] = 'true'
), logs AS (
  SELECT DISTINCT ts, to_json(list_sort(map_entries(labels))) AS lk, line,
         to_json(list_sort(list_filter(map_entries(labels), lambda e: e.value <> ''))) AS stream,
         nullif(labels['namespace'], '') AS namespace, nullif(labels['pod'], '') AS pod
  FROM log_entries
)
SELECT f.trace_id, f.span_id, l.ts, l.stream, l.line
FROM failing f JOIN logs l ON l.namespace = f.namespace AND l.pod = f.pod
 AND epoch_us(l.ts) BETWEEN f.lo AND f.hi
