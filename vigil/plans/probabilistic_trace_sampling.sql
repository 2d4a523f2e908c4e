-- Every span of the traces whose MD5-derived bucket is in the 10% share.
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
SELECT trace_id, span_id, service, start_ts, duration_us FROM spans
WHERE CAST(('0x' || substr(md5(trace_id), 1, 8)) AS BIGINT) % 10000 < 1000
