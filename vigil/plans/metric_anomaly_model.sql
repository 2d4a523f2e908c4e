-- Per-series baseline (mean, population deviation) of the first 70% of each series'
-- time span; later samples scored by z-score, anomalous above 3.
WITH s AS (
  SELECT name,
         to_json(list_sort(list_filter(map_entries(labels), lambda e: e.value <> ''))) AS series,
         ts, epoch_us(ts) AS us, value
  FROM metric_samples
  WHERE lower(CAST(value AS VARCHAR)) NOT LIKE '%nan%'
), b AS (
  SELECT name, series, CAST(floor(min(us) + (max(us) - min(us)) * 0.7) AS BIGINT) AS split
  FROM s GROUP BY ALL
), t AS (
  SELECT s.*, s.us <= b.split AS train FROM s JOIN b USING (name, series)
), m AS (
  SELECT name, series, avg(value) AS baseline_mean, stddev_pop(value) AS baseline_std
  FROM t WHERE train GROUP BY ALL
)
SELECT t.name, t.series, t.ts, t.value, m.baseline_mean, m.baseline_std,
       CASE WHEN m.baseline_std > 0 THEN abs(t.value - m.baseline_mean) / m.baseline_std END AS score,
       CASE WHEN m.baseline_std > 0 THEN abs(t.value - m.baseline_mean) / m.baseline_std > 3
            ELSE abs(t.value - m.baseline_mean) > 0 END AS anomalous
FROM t JOIN m USING (name, series)
WHERE NOT t.train
