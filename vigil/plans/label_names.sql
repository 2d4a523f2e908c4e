-- Label keys with a non-empty value somewhere, without __name__, ascending.
SELECT DISTINCT e.key AS label_name
FROM (SELECT unnest(map_entries(labels)) AS e FROM metric_samples)
WHERE e.value <> '' AND e.key <> '__name__'
ORDER BY label_name
