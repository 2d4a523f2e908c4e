-- Every broker record decoded to name, event time and text maps of tags and fields.
WITH d AS (
  SELECT topic, kafka_partition, kafka_offset,
         CASE WHEN json_valid(value) AND json_type(value::JSON) = 'OBJECT' THEN value::JSON END AS j
  FROM metric_messages
)
SELECT topic, kafka_partition, kafka_offset,
       CASE WHEN json_type(j, '$.name') = 'VARCHAR' THEN j->>'$.name' END AS name,
       CASE WHEN json_type(j, '$.timestamp') IN ('BIGINT', 'UBIGINT')
             AND abs(TRY_CAST(j->>'$.timestamp' AS BIGINT)) < 9000000000000
            THEN to_timestamp(TRY_CAST(j->>'$.timestamp' AS BIGINT)) END AS timestamp,
       CASE WHEN json_type(j, '$.tags') = 'OBJECT'
            THEN map_from_entries(list_transform(json_keys(j, '$.tags'),
                   lambda k: {'key': k, 'value': j->'$.tags'->>k})) END AS tags,
       CASE WHEN json_type(j, '$.fields') = 'OBJECT'
            THEN map_from_entries(list_transform(json_keys(j, '$.fields'),
                   lambda k: {'key': k, 'value': j->'$.fields'->>k})) END AS fields
FROM d
