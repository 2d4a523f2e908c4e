-- Distinct records per measurement and UTC day of the envelope time, with time bounds.
WITH r AS (
  SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) *
  FROM metric_messages
), d AS (
  SELECT CASE WHEN json_valid(value) AND json_type(value::JSON) = 'OBJECT' THEN value::JSON END AS j FROM r
), e AS (
  SELECT CASE WHEN json_type(j, '$.name') = 'VARCHAR' THEN j->>'$.name' END AS name,
         CASE WHEN json_type(j, '$.timestamp') IN ('BIGINT', 'UBIGINT')
               AND abs(TRY_CAST(j->>'$.timestamp' AS BIGINT)) < 9000000000000
              THEN to_timestamp(TRY_CAST(j->>'$.timestamp' AS BIGINT)) END AS ts
  FROM d
)
SELECT name, CAST(ts AS DATE) AS day, count(*) AS records, min(ts) AS first_ts, max(ts) AS last_ts
FROM e WHERE name IS NOT NULL AND ts IS NOT NULL
GROUP BY ALL
