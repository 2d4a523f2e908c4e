-- Publisher lines in [06:00, 07:00), oldest first, at most 5000, ranked.
WITH e AS (
  SELECT DISTINCT ts, to_json(list_sort(map_entries(labels))) AS lk, line,
         to_json(list_sort(list_filter(map_entries(labels), lambda e: e.value <> ''))) AS stream
  FROM log_entries
  WHERE coalesce(labels['namespace'], '') = 'uc2' AND coalesce(labels['app'], '') = 'publisher'
    AND ts >= TIMESTAMPTZ '2026-05-04 06:00:00+00' AND ts < TIMESTAMPTZ '2026-05-04 07:00:00+00'
), r AS (
  SELECT CAST(row_number() OVER (ORDER BY ts, stream, line) AS INTEGER) AS rank, ts, stream, line FROM e
)
SELECT * FROM r WHERE rank <= 5000
