-- Every ordered pair of probe nodes with count, min, mean and max latency.
WITH rec AS (
  SELECT DISTINCT ON (kafka_partition, kafka_offset) value FROM latency_records
), kv AS (
  SELECT list_transform(string_split(value, ','), lambda p: {
           'k': split_part(p, ':', 1),
           'v': CASE WHEN strpos(p, ':') > 0 THEN p[strpos(p, ':') + 1:] END}) AS pairs
  FROM rec
), parsed AS (
  SELECT nullif(list_filter(pairs, lambda x: x.k = 'host_name')[1].v, '') AS host_name,
         nullif(list_filter(pairs, lambda x: x.k = 'target_name')[1].v, '') AS target_name,
         TRY_CAST(nullif(list_filter(pairs, lambda x: x.k = 'tcp_latency')[1].v, '') AS DOUBLE) AS ms
  FROM kv
), nodes AS (
  SELECT DISTINCT node_name AS node FROM pods
  WHERE contains(pod, 'tcp-latency') AND pod <> 'tcp-latency-3' AND node_name IS NOT NULL
), stats AS (
  SELECT host_name, target_name, count(*) AS samples, min(ms) AS min_ms, avg(ms) AS mean_ms, max(ms) AS max_ms
  FROM parsed WHERE ms IS NOT NULL GROUP BY ALL
)
SELECT a.node AS host_name, b.node AS target_name, coalesce(s.samples, 0) AS samples,
       s.min_ms, s.mean_ms, s.max_ms
FROM nodes a CROSS JOIN nodes b
LEFT JOIN stats s ON s.host_name = a.node AND s.target_name = b.node
