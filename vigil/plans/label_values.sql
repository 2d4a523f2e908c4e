-- Distinct non-empty values of the host label.
SELECT DISTINCT labels['host'] AS value
FROM metric_samples
WHERE labels['host'] IS NOT NULL AND labels['host'] <> ''
