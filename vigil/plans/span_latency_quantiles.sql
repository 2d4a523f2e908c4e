-- Exact duration at rank ceil(q * n) per service, for q = 0.5, 0.95, 0.99.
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
), r AS (
  SELECT service, duration_us, row_number() OVER (PARTITION BY service ORDER BY duration_us) AS rk,
         count(*) OVER (PARTITION BY service) AS n
  FROM spans WHERE service IS NOT NULL AND duration_us IS NOT NULL
)
SELECT service, n AS spans,
       CAST(max(duration_us) FILTER (WHERE rk = ceil(n * 0.5)) AS DOUBLE) AS p50_us,
       CAST(max(duration_us) FILTER (WHERE rk = ceil(n * 0.95)) AS DOUBLE) AS p95_us,
       CAST(max(duration_us) FILTER (WHERE rk = ceil(n * 0.99)) AS DOUBLE) AS p99_us
FROM r GROUP BY service, n
