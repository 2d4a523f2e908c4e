-- The series store: one row per name, series and time, the largest value (NaN largest).
SELECT name,
       to_json(list_sort(list_filter(map_entries(labels), lambda e: e.value <> ''))) AS series,
       ts, max(value) AS value
FROM metric_samples
GROUP BY ALL
