-- The 20 newest traces with an ingest-api span starting from 06:00 to 12:00 on 2026-05-04, ranked.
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
), hits AS (
  SELECT DISTINCT trace_id FROM spans
  WHERE service = 'ingest-api' AND start_ts BETWEEN TIMESTAMPTZ '2026-05-04 06:00:00+00' AND TIMESTAMPTZ '2026-05-04 12:00:00+00'
), ordered AS (
  SELECT *, row_number() OVER (PARTITION BY trace_id ORDER BY parent_span_id IS NOT NULL, start_ts, span_id) AS place
  FROM spans WHERE trace_id IN (SELECT trace_id FROM hits)
), traces AS (
  SELECT trace_id, max(service) FILTER (WHERE place = 1) AS root_service, max(operation) FILTER (WHERE place = 1) AS root_operation,
         min(start_ts) AS first_ts, max(epoch_us(start_ts) + coalesce(duration_us, 0)) - min(epoch_us(start_ts)) AS extent,
         count(*) AS span_count
  FROM ordered GROUP BY trace_id
)
SELECT CAST(row_number() OVER (ORDER BY first_ts DESC, trace_id) AS INTEGER) AS rank, trace_id, root_service, root_operation,
       first_ts AS start_ts, extent AS duration_us, span_count
FROM traces ORDER BY rank LIMIT 20
