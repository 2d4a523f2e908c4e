-- Scraped samples: kept measurements, sd* disks and eth* interfaces, one sample per
-- finite numeric field, labels = non-null tags plus job=telegraf (job moves to exported_job).
WITH d AS (
  SELECT CASE WHEN json_valid(value) AND json_type(value::JSON) = 'OBJECT' THEN value::JSON END AS j
  FROM metric_messages
), e AS (
  SELECT CASE WHEN json_type(j, '$.name') = 'VARCHAR' THEN j->>'$.name' END AS m,
         CASE WHEN json_type(j, '$.timestamp') IN ('BIGINT', 'UBIGINT')
               AND abs(TRY_CAST(j->>'$.timestamp' AS BIGINT)) < 9000000000000
              THEN to_timestamp(TRY_CAST(j->>'$.timestamp' AS BIGINT)) END AS ts,
         CASE WHEN json_type(j, '$.tags') = 'OBJECT'
              THEN list_filter(list_transform(json_keys(j, '$.tags'),
                     lambda k: {'key': k, 'value': j->'$.tags'->>k}), lambda x: x.value IS NOT NULL) END AS tags,
         CASE WHEN json_type(j, '$.fields') = 'OBJECT'
              THEN list_transform(json_keys(j, '$.fields'),
                     lambda k: {'key': k, 'value': j->'$.fields'->>k}) END AS fields
  FROM d
), k AS (
  SELECT * FROM e
  WHERE m IN ('cpu', 'mem', 'disk', 'diskio', 'net', 'system', 'kubernetes_pod_container', 'kubernetes_pod_network')
    AND ts IS NOT NULL
    AND (m <> 'disk' OR coalesce(regexp_full_match(list_filter(tags, lambda x: x.key = 'device')[1].value, 'sd.*'), false))
    AND (m <> 'net' OR coalesce(regexp_full_match(list_filter(tags, lambda x: x.key = 'interface')[1].value, 'eth.*'), false))
), s AS (
  SELECT m, ts, tags, unnest(fields) AS f FROM k
), lab AS (
  SELECT m || '_' || f.key AS name, ts, TRY_CAST(f.value AS DOUBLE) AS value,
         list_transform(
           list_filter(tags, lambda x: NOT (x.key = 'exported_job' AND list_contains(list_transform(tags, lambda y: y.key), 'job'))),
           lambda x: {'key': CASE WHEN x.key = 'job' THEN 'exported_job' ELSE x.key END, 'value': x.value})
         || [{'key': 'job', 'value': 'telegraf'}] AS labels
  FROM s
)
SELECT name, to_json(list_sort(list_filter(labels, lambda e: e.value <> ''))) AS series, ts, value
FROM lab
WHERE value IS NOT NULL AND NOT isnan(value) AND NOT isinf(value)
