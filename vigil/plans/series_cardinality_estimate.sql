-- Exact distinct series per metric name (the job's estimate must lie within 1% here).
SELECT name,
       CAST(count(DISTINCT to_json(list_sort(list_filter(map_entries(labels), lambda e: e.value <> '')))) AS DOUBLE)
         AS series_estimate
FROM metric_samples
GROUP BY name
