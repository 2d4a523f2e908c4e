-- Per service, operation and minute: calls, errors, duration sum, cumulative buckets.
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
SELECT service, operation, make_timestamp((epoch_us(start_ts) // 60000000) * 60000000) AS window_start,
       count(*) AS calls,
       count(*) FILTER (WHERE list_contains(list_transform(list_filter(tag_list, lambda t: t.key = 'error'), lambda t: t.value)[-1:], 'true')) AS errors,
       CAST(sum(duration_us) AS BIGINT) AS duration_sum_us,
       [count(*) FILTER (WHERE duration_us <= 2000), count(*) FILTER (WHERE duration_us <= 4000), count(*) FILTER (WHERE duration_us <= 8000), count(*) FILTER (WHERE duration_us <= 16000), count(*) FILTER (WHERE duration_us <= 32000), count(*) FILTER (WHERE duration_us <= 64000), count(*) FILTER (WHERE duration_us <= 128000), count(*) FILTER (WHERE duration_us <= 256000), count(*) FILTER (WHERE duration_us <= 512000), count(*) FILTER (WHERE duration_us <= 1024000), count(*) FILTER (WHERE duration_us <= 2048000), count(*) FILTER (WHERE duration_us <= 4096000), count(*) FILTER (WHERE duration_us <= 8192000), count(*) FILTER (WHERE duration_us <= 16384000)] AS bucket_counts
FROM spans WHERE service IS NOT NULL
GROUP BY ALL
