-- Records per follower count within 3-second arrival batches.
WITH m AS (
    SELECT DISTINCT topic, "partition", "offset", "timestamp", decode(value) AS v
    FROM post_messages WHERE topic = 'tweets'
), d AS (
    SELECT *, CASE WHEN json_valid(v) THEN CASE WHEN json_type(v) = 'OBJECT' THEN v END END AS j FROM m
), f AS (
    SELECT *,
        CASE WHEN json_type(j, '$.id') IN ('BIGINT', 'UBIGINT')
              AND TRY_CAST(json_extract_string(j, '$.id') AS HUGEINT) <= 9223372036854775807
             THEN CAST(json_extract_string(j, '$.id') AS BIGINT) END AS id,
        CASE WHEN json_type(j, '$.user.id') IN ('BIGINT', 'UBIGINT')
              AND TRY_CAST(json_extract_string(j, '$.user.id') AS HUGEINT) <= 9223372036854775807
             THEN CAST(json_extract_string(j, '$.user.id') AS BIGINT) END AS user_id,
        CASE WHEN json_type(j, '$.user.followers_count') IN ('BIGINT', 'UBIGINT')
              AND TRY_CAST(json_extract_string(j, '$.user.followers_count') AS HUGEINT) BETWEEN -2147483648 AND 2147483647
             THEN CAST(json_extract_string(j, '$.user.followers_count') AS INTEGER) END AS followers_count,
        json_extract_string(j, '$.user.lang') AS lang,
        json_extract_string(j, '$.text') AS text,
        json_extract_string(j, '$.source') AS source,
        json_extract_string(j, '$.timestamp_ms') AS ts
    FROM d
), e AS (
    SELECT *,
        CASE WHEN regexp_full_match(ts, '[0-9]+') AND TRY_CAST(ts AS HUGEINT) <= 253402300799999
             THEN CAST(TRY_CAST(ts AS HUGEINT) // 1000 AS BIGINT) END AS event_s
    FROM f
)
SELECT make_timestamp((epoch_us("timestamp") // 3000000) * 3000000) AS batch_start, followers_count, count(*) AS n
FROM e GROUP BY ALL
