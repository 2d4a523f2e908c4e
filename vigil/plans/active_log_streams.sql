-- Number of uc1 log streams with an entry in the trailing minute at each step.
WITH e AS (
  SELECT DISTINCT ts, to_json(list_sort(list_filter(map_entries(labels), lambda e: e.value <> ''))) AS stream
  FROM log_entries
  WHERE coalesce(labels['namespace'], '') = 'uc1'
), steps AS (
  SELECT epoch_us(TIMESTAMPTZ '2026-05-04 06:00:00+00') + k * 60000000 AS t FROM range(0, 361) r(k)
)
SELECT make_timestamp(t) AS ts, count(DISTINCT stream) AS streams
FROM e JOIN steps ON epoch_us(e.ts) > t - 60000000 AND epoch_us(e.ts) <= t
GROUP BY t
