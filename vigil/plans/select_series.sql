-- Samples of one metric whose labels match exact and whole-value regex matchers.
SELECT name,
       to_json(list_sort(list_filter(map_entries(labels), lambda e: e.value <> ''))) AS series,
       ts, value
FROM metric_samples
WHERE name = 'kubernetes_pod_container_memory_usage_bytes'
  AND coalesce(labels['namespace'], '') = 'uc1'
  AND regexp_full_match(coalesce(labels['pod_name'], ''), 'file-server.+')
