-- Root and depth of every span by walking parent links; a missing parent makes orphans, a cycle has no root.
WITH RECURSIVE flat AS (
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
), nodes AS (
  SELECT s.trace_id, s.span_id, s.parent_span_id,
         p.span_id IS NOT NULL AS has_parent
  FROM spans s LEFT JOIN spans p ON s.trace_id = p.trace_id AND s.parent_span_id = p.span_id
), walk AS (
  SELECT trace_id, span_id, span_id AS anc, 0 AS depth FROM nodes
  UNION ALL
  SELECT w.trace_id, w.span_id, n.parent_span_id, w.depth + 1
  FROM walk w JOIN nodes n ON n.trace_id = w.trace_id AND n.span_id = w.anc
  WHERE n.has_parent AND w.depth <= 1000
), top AS (
  SELECT trace_id, span_id, arg_max(anc, depth) AS root_span_id, max(depth) AS depth FROM walk GROUP BY ALL
)
SELECT n.trace_id, n.span_id, CASE WHEN t.depth <= 1000 THEN t.root_span_id END AS root_span_id,
       CASE WHEN t.depth <= 1000 THEN CAST(t.depth AS INTEGER) END AS depth, t.depth <= 1000 AND r.parent_span_id IS NOT NULL AS orphan
FROM nodes n JOIN top t USING (trace_id, span_id)
JOIN nodes r ON r.trace_id = t.trace_id AND r.span_id = t.root_span_id
