-- Entries at most 72 hours old on arrival, repeats kept.
SELECT ts, received_at, to_json(list_sort(list_filter(map_entries(labels), lambda e: e.value <> ''))) AS stream, line
FROM log_entries
WHERE epoch_us(ts) >= epoch_us(received_at) - 259200000000
