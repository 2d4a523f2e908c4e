-- Daily distinct entries, UTF-8 bytes and streams per namespace and app.
WITH e AS (
  SELECT DISTINCT ts, to_json(list_sort(map_entries(labels))) AS lk, line,
         labels['namespace'] AS namespace, labels['app'] AS app, to_json(list_sort(list_filter(map_entries(labels), lambda e: e.value <> ''))) AS stream
  FROM log_entries
)
SELECT CAST(ts AS DATE) AS day, namespace, app, count(*) AS entries,
       CAST(sum(octet_length(encode(line))) AS BIGINT) AS bytes, count(DISTINCT stream) AS streams
FROM e GROUP BY ALL
