-- Original samples plus per-minute minimum and maximum rows of each series.
WITH s AS (
  SELECT name,
         to_json(list_sort(list_filter(map_entries(labels), lambda e: e.value <> ''))) AS series,
         ts, value
  FROM metric_samples
), w AS (
  SELECT name, series, make_timestamp((epoch_us(ts) // 60000000) * 60000000) AS ws,
         min(value) AS lo, max(value) AS hi
  FROM s WHERE lower(CAST(value AS VARCHAR)) NOT LIKE '%nan%'
  GROUP BY ALL
)
SELECT name, series, ts, value FROM s
UNION ALL SELECT name || '_min', series, ws, lo FROM w
UNION ALL SELECT name || '_max', series, ws, hi FROM w
