-- Log entries naming a known trace (span documents and Zipkin spans), with the
-- trace's first start, extent and distinct span count.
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
), z AS (
  SELECT received_at, unnest(json_transform(body, '[{"traceId":"VARCHAR","id":"VARCHAR","parentId":"VARCHAR","kind":"VARCHAR","name":"VARCHAR","timestamp":"BIGINT","duration":"BIGINT","localEndpoint":{"serviceName":"VARCHAR","ipv4":"VARCHAR"},"tags":"MAP(VARCHAR, VARCHAR)","annotations":[{"timestamp":"BIGINT","value":"VARCHAR"}]}]')) AS s
  FROM zipkin_batches WHERE json_valid(body) AND json_type(body::JSON) = 'ARRAY'
), zflat AS (
  SELECT lower(s.traceId) AS trace_id, lower(s.id) AS span_id, nullif(lower(s.parentId), '') AS parent_span_id,
         s.localEndpoint.serviceName AS service, s.name AS operation, make_timestamp(s.timestamp) AS start_ts,
         s.duration AS duration_us, s.tags AS tags,
         CASE WHEN s.localEndpoint.ipv4 IS NOT NULL THEN MAP {'ip': s.localEndpoint.ipv4} ELSE MAP {} END AS process_tags,
         CAST(coalesce(len(s.annotations), 0) AS INTEGER) AS log_events, s.kind AS kind, received_at
  FROM z WHERE s.traceId IS NOT NULL AND s.id IS NOT NULL
), zspans AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY trace_id, span_id, kind
              ORDER BY received_at DESC, duration_us DESC, operation DESC, start_ts DESC, parent_span_id DESC, service DESC) AS rn
    FROM zflat) WHERE rn = 1
), allspans AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY trace_id, span_id, kind
              ORDER BY duration_us DESC, operation DESC, start_ts DESC, parent_span_id DESC, service DESC) AS rn
    FROM (SELECT trace_id, span_id, parent_span_id, service, operation, start_ts, duration_us, NULL AS kind FROM spans
          UNION ALL
          SELECT trace_id, span_id, parent_span_id, service, operation, start_ts, duration_us, kind FROM zspans))
  WHERE rn = 1
), traces AS (
  SELECT trace_id, min(start_ts) AS trace_start,
         max(epoch_us(start_ts) + coalesce(duration_us, 0)) - min(epoch_us(start_ts)) AS trace_duration_us,
         count(DISTINCT span_id) AS span_count
  FROM allspans GROUP BY trace_id
), logs AS (
  SELECT DISTINCT ts, to_json(list_sort(map_entries(labels))) AS lk, line,
         to_json(list_sort(list_filter(map_entries(labels), lambda e: e.value <> ''))) AS stream
  FROM log_entries
), linked AS (
  SELECT ts, stream,
         lower(coalesce(nullif(regexp_extract(line, 'traceID=([A-Za-z0-9_]+)', 1), ''),
                        nullif(regexp_extract(line, 'trace_id=([A-Za-z0-9]+)', 1), ''))) AS trace_id
  FROM logs
)
SELECT l.ts, l.stream, l.trace_id, t.trace_start, t.trace_duration_us, t.span_count
FROM linked l JOIN traces t USING (trace_id)
