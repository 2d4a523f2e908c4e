-- Distinct publisher log entries per stream in the trailing minute at each step.
WITH e AS (
  SELECT DISTINCT ts, to_json(list_sort(map_entries(labels))) AS lk, line,
         to_json(list_sort(list_filter(map_entries(labels), lambda e: e.value <> ''))) AS stream
  FROM log_entries
  WHERE coalesce(labels['namespace'], '') = 'uc2' AND regexp_full_match(coalesce(labels['pod'], ''), 'publisher.+')
), steps AS (
  SELECT epoch_us(TIMESTAMPTZ '2026-05-04 06:00:00+00') + k * 60000000 AS t FROM range(0, 361) r(k)
)
SELECT stream, make_timestamp(t) AS ts, count(*) AS lines
FROM e JOIN steps ON epoch_us(e.ts) > t - 60000000 AND epoch_us(e.ts) <= t
GROUP BY stream, t
