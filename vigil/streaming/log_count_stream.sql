-- Distinct entries per stream and minute window (w - 60 s, w], counting only entries
-- received at most 30 s after their window ends.
WITH e AS (
  SELECT DISTINCT ts, to_json(list_sort(map_entries(labels))) AS lk, line,
         to_json(list_sort(list_filter(map_entries(labels), lambda e: e.value <> ''))) AS stream,
         CAST(ceil(epoch_us(ts) / 60000000.0) AS BIGINT) * 60000000 AS w, received_at
  FROM log_entries
)
SELECT stream, make_timestamp(w) AS window_end, count(DISTINCT (ts, lk, line)) AS lines
FROM e
WHERE epoch_us(received_at) <= w + 30000000
GROUP BY stream, w
