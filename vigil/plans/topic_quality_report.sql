-- Per topic: all and distinct records, and of these the undecodable, more than 30 s late and misnamed ones.
WITH c AS (
  SELECT topic, kafka_partition, kafka_offset, count(*) AS copies, any_value(value) AS value,
         any_value(kafka_ts) AS kafka_ts
  FROM metric_messages GROUP BY ALL
), d AS (
  SELECT c.*, CASE WHEN json_valid(value) AND json_type(value::JSON) = 'OBJECT' THEN value::JSON END AS j FROM c
), e AS (
  SELECT topic, copies, kafka_ts, CASE WHEN json_type(j, '$.name') = 'VARCHAR' THEN j->>'$.name' END AS name,
         CASE WHEN json_type(j, '$.timestamp') IN ('BIGINT', 'UBIGINT')
               AND abs(TRY_CAST(j->>'$.timestamp' AS BIGINT)) < 9000000000000
              THEN TRY_CAST(j->>'$.timestamp' AS BIGINT) END AS ts_s
  FROM d
)
SELECT topic, CAST(sum(copies) AS BIGINT) AS records, count(*) AS distinct_records,
       count(*) FILTER (WHERE name IS NULL OR ts_s IS NULL) AS undecodable,
       count(*) FILTER (WHERE name IS NOT NULL AND epoch_us(kafka_ts) - ts_s * 1000000 > 30000000) AS late,
       count(*) FILTER (WHERE ts_s IS NOT NULL AND topic NOT IN ('overcloud_' || name, 'undercloud_' || name)) AS name_mismatch,
       make_timestamp(min(ts_s) * 1000000) AS first_ts, make_timestamp(max(ts_s) * 1000000) AS last_ts
FROM e GROUP BY topic
