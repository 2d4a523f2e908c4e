-- The current version of every document: its row with the latest indexed_at.
WITH latest AS (
  SELECT doc_id, max(indexed_at) AS indexed_at FROM metric_documents GROUP BY doc_id
), cur AS (
  SELECT DISTINCT ON (d.doc_id) d.* FROM metric_documents d JOIN latest USING (doc_id, indexed_at)
)
SELECT doc_id, index_name, make_timestamp(timestamp_ms * 1000) AS ts, measurement, host, device, fields, indexed_at
FROM cur
