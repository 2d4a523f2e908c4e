-- Stored span documents as one flat span per (trace_id, span_id).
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
)
SELECT trace_id, span_id, parent_span_id, service, operation, start_ts, duration_us,
       map_from_entries(list_transform(list_filter(tag_list, lambda x, i: x.key IS NOT NULL AND NOT list_contains(list_transform(list_slice(tag_list, i + 1, len(tag_list)), lambda y: y.key), x.key)), lambda x: {'key': x.key, 'value': x.value})) AS tags,
       map_from_entries(list_transform(list_filter(ptag_list, lambda x, i: x.key IS NOT NULL AND NOT list_contains(list_transform(list_slice(ptag_list, i + 1, len(ptag_list)), lambda y: y.key), x.key)), lambda x: {'key': x.key, 'value': x.value})) AS process_tags,
       CAST(log_events AS INTEGER) AS log_events
FROM spans
