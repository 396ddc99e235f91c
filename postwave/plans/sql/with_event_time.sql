-- Post id and event time (epoch milliseconds truncated to seconds) per record.
WITH m AS (
    SELECT DISTINCT topic, "partition", "offset", decode(value) AS v
    FROM post_messages WHERE topic = 'tweets'
), d AS (
    SELECT *, CASE WHEN json_valid(v) THEN CASE WHEN json_type(v) = 'OBJECT' THEN v END END AS j FROM m
), f AS (
    SELECT *,
        CASE WHEN json_type(j, '$.id') IN ('BIGINT', 'UBIGINT')
              AND TRY_CAST(json_extract_string(j, '$.id') AS HUGEINT) <= 9223372036854775807
             THEN CAST(json_extract_string(j, '$.id') AS BIGINT) END AS id,
        json_extract_string(j, '$.timestamp_ms') AS ts
    FROM d
)
SELECT topic, "partition", "offset", id,
       CASE WHEN regexp_full_match(ts, '[0-9]+') AND TRY_CAST(ts AS HUGEINT) <= 253402300799999
            THEN make_timestamp(CAST(CAST(ts AS HUGEINT) // 1000 AS BIGINT) * 1000000) END AS event_time
FROM f
