-- The five most used hashtags of each sliding window (posts per distinct tag; ties by tag).
WITH m AS (
    SELECT DISTINCT topic, "partition", "offset", decode(value) AS v
    FROM post_messages WHERE topic = 'tweets'
), d AS (
    SELECT *, CASE WHEN json_valid(v) THEN CASE WHEN json_type(v) = 'OBJECT' THEN v END END AS j FROM m
), e AS (
    SELECT topic, "partition", "offset", json_extract_string(j, '$.text') AS text,
        CASE WHEN regexp_full_match(json_extract_string(j, '$.timestamp_ms'), '[0-9]+')
              AND TRY_CAST(json_extract_string(j, '$.timestamp_ms') AS HUGEINT) <= 253402300799999
             THEN CAST(TRY_CAST(json_extract_string(j, '$.timestamp_ms') AS HUGEINT) // 1000 AS BIGINT) END AS event_s
    FROM d
), tags AS (
    SELECT DISTINCT topic, "partition", "offset", event_s,
        unnest(regexp_extract_all(lower(text), '(?:^|[^\p{L}\p{N}_])#([\p{L}\p{N}_]+)', 1)) AS hashtag
    FROM e WHERE event_s IS NOT NULL
), counted AS (
    SELECT ws, hashtag, count(*) AS n
    FROM (SELECT hashtag, event_s, (event_s // 180 - k) * 180 AS ws FROM tags, range(3) AS t(k))
    WHERE event_s < ws + 420
    GROUP BY ws, hashtag
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY ws ORDER BY n DESC, hashtag) AS rank FROM counted
)
SELECT make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 420) * 1000000) AS window_end,
       hashtag, n, rank
FROM ranked WHERE rank <= 5
