-- Current documents whose device is not sdb1 (null included) in [start, end] ms.
WITH latest AS (
  SELECT doc_id, max(indexed_at) AS indexed_at FROM metric_documents GROUP BY doc_id
), cur AS (
  SELECT DISTINCT ON (d.doc_id) d.* FROM metric_documents d JOIN latest USING (doc_id, indexed_at)
)
SELECT doc_id, index_name, make_timestamp(timestamp_ms * 1000) AS ts, measurement, host, device
FROM cur
WHERE device IS DISTINCT FROM 'sdb1' AND timestamp_ms BETWEEN 1777852800000 AND 1777863600000
ORDER BY timestamp_ms, doc_id
LIMIT 10000
