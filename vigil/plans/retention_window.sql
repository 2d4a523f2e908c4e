-- Documents per index and UTC day; days before 2026-05-05 are expired.
SELECT index_name, CAST(make_timestamp(timestamp_ms * 1000) AS DATE) AS day, count(*) AS docs,
       CAST(make_timestamp(timestamp_ms * 1000) AS DATE) < DATE '2026-05-05' AS expired
FROM metric_documents
WHERE timestamp_ms IS NOT NULL
GROUP BY ALL
