-- Posts per author and UTC day of event time, with first and last event time.
WITH m AS (
    SELECT DISTINCT topic, "partition", "offset", decode(value) AS v
    FROM post_messages WHERE topic = 'tweets'
), d AS (
    SELECT *, CASE WHEN json_valid(v) THEN CASE WHEN json_type(v) = 'OBJECT' THEN v END END AS j FROM m
), e AS (
    SELECT
        CASE WHEN json_type(j, '$.user.id') IN ('BIGINT', 'UBIGINT')
              AND TRY_CAST(json_extract_string(j, '$.user.id') AS HUGEINT) <= 9223372036854775807
             THEN CAST(json_extract_string(j, '$.user.id') AS BIGINT) END AS user_id,
        CASE WHEN regexp_full_match(json_extract_string(j, '$.timestamp_ms'), '[0-9]+')
              AND TRY_CAST(json_extract_string(j, '$.timestamp_ms') AS HUGEINT) <= 253402300799999
             THEN CAST(TRY_CAST(json_extract_string(j, '$.timestamp_ms') AS HUGEINT) // 1000 AS BIGINT) END AS event_s
    FROM d
)
SELECT make_timestamp((event_s // 86400) * 86400 * 1000000) AS day, user_id, count(*) AS posts,
       make_timestamp(min(event_s) * 1000000) AS first_event_time,
       make_timestamp(max(event_s) * 1000000) AS last_event_time
FROM e WHERE event_s IS NOT NULL
GROUP BY 1, user_id
