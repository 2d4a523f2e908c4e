-- Exported memory rows whose text (name, then label values by key) has an include
-- term and no exclude term.
WITH t AS (
  SELECT *, concat_ws(',', name, list_transform(list_sort(map_entries(labels)), lambda e: e.value)) AS txt
  FROM metric_samples
  WHERE name = 'kubernetes_pod_container_memory_usage_bytes'
)
SELECT name,
       to_json(list_sort(list_filter(map_entries(labels), lambda e: e.value <> ''))) AS series,
       ts, value
FROM t
WHERE (contains(txt, 'file-server') OR contains(txt, 'file-client')) AND NOT contains(txt, 'istio-proxy')
