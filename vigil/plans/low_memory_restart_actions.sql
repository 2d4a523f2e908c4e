-- Restart actions: publisher lines with integer memory_usage_bytes <= 50,000,000,
-- folded per namespace in time order with a 60 s cooldown after each emitted action.
WITH RECURSIVE l AS (
  SELECT received_at, string_split(line, ' ') AS parts FROM line_protocol_lines
), p AS (
  SELECT received_at, parts[1] AS head, string_split(parts[1], ',') AS hi,
         string_split(parts[2], ',') AS fi, parts[3] AS tns, len(parts) AS np
  FROM l
), ok AS (
  SELECT * FROM p
  WHERE np BETWEEN 2 AND 3 AND length(hi[1]) > 0
    AND coalesce(list_bool_and(list_transform(hi[2:], lambda x: strpos(x, '=') > 1)), true)
    AND coalesce(list_bool_and(list_transform(fi, lambda x: strpos(x, '=') > 1)), true)
    AND (tns IS NULL OR regexp_full_match(tns, '-?[0-9]+'))
), f AS (
  SELECT *,
         list_filter(fi, lambda x: split_part(x, '=', 1) = 'memory_usage_bytes')[1] AS mem_pair,
         list_filter(hi[2:], lambda x: split_part(x, '=', 1) = 'namespace')[1] AS ns_pair,
         list_filter(hi[2:], lambda x: split_part(x, '=', 1) = 'pod_name')[1] AS pod_pair
  FROM ok
), b AS (
  SELECT substr(ns_pair, strpos(ns_pair, '=') + 1) AS namespace,
         substr(pod_pair, strpos(pod_pair, '=') + 1) AS pod_name,
         TRY_CAST(rtrim(substr(mem_pair, strpos(mem_pair, '=') + 1), 'i') AS BIGINT) AS value,
         coalesce((TRY_CAST(tns AS HUGEINT) - ((TRY_CAST(tns AS HUGEINT) % 1000) + 1000) % 1000) // 1000,
                  epoch_us(received_at)) AS t
  FROM f
  WHERE contains(head, 'publisher')
    AND regexp_full_match(substr(mem_pair, strpos(mem_pair, '=') + 1), '-?[0-9]+i')
), breaches AS (
  SELECT * FROM b WHERE value <= 50000000 AND namespace IS NOT NULL
), inst AS (
  SELECT namespace, t, min({'n': pod_name IS NULL, 'p': pod_name, 'v': value}) AS m
  FROM breaches GROUP BY ALL
), ordered AS (
  SELECT *, row_number() OVER (PARTITION BY namespace ORDER BY t) AS rn FROM inst
), rec(namespace, rn, last, emit) AS (
  SELECT namespace, rn, t, true FROM ordered WHERE rn = 1
  UNION ALL
  SELECT o.namespace, o.rn,
         CASE WHEN o.t >= r.last + 60000000 THEN o.t ELSE r.last END,
         o.t >= r.last + 60000000
  FROM rec r JOIN ordered o ON o.namespace = r.namespace AND o.rn = r.rn + 1
)
SELECT o.namespace, make_timestamp(CAST(o.t AS BIGINT)) AS action_ts, o.m.p AS pod_name, o.m.v AS value,
       'kubectl -n ' || o.namespace || ' rollout restart deploy' AS command
FROM rec JOIN ordered o USING (namespace, rn)
WHERE rec.emit
