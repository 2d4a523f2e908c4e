-- Labels of each pod container's log stream; a label without a value is absent.
WITH c AS (
  SELECT DISTINCT ON (uid, container) *, regexp_replace(controller_name, '-[0-9a-f]{8,10}$', '') AS controller FROM pods
), named AS (
  SELECT *, coalesce(nullif(labels['app.kubernetes.io/name'], ''), nullif(labels['app'], ''), nullif(controller, ''), pod) AS app FROM c
), all_labels AS (
  SELECT uid, container, unnest([
    {'key': 'namespace', 'value': namespace}, {'key': 'pod', 'value': pod}, {'key': 'container', 'value': container},
    {'key': 'node_name', 'value': node_name}, {'key': 'app', 'value': app}, {'key': 'job', 'value': namespace || '/' || app},
    {'key': 'instance', 'value': coalesce(nullif(labels['app.kubernetes.io/instance'], ''), labels['instance'])},
    {'key': 'component', 'value': coalesce(nullif(labels['app.kubernetes.io/component'], ''), labels['component'])},
    {'key': 'workload_id', 'value': coalesce(nullif(labels['workload_id'], ''), labels['workload-id'])}]) AS l
  FROM named
)
SELECT uid, container, map_from_entries(list(l)) AS labels FROM all_labels WHERE l.value <> '' GROUP BY uid, container
