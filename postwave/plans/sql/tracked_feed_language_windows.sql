-- Feed posts with a tracked hashtag per author language in sliding windows.
WITH d AS (
    SELECT line_id, line, CASE WHEN json_valid(line) THEN CASE WHEN json_type(line) = 'OBJECT' THEN line END END AS j
    FROM feed_lines
), e AS (
    SELECT *,
        CASE WHEN json_type(j, '$.id') IN ('BIGINT', 'UBIGINT')
              AND TRY_CAST(json_extract_string(j, '$.id') AS HUGEINT) <= 9223372036854775807
             THEN CAST(json_extract_string(j, '$.id') AS BIGINT) END AS id
    FROM d
), kw AS (
    SELECT DISTINCT lower(regexp_replace(entry, '^#+', '')) AS word
    FROM (SELECT regexp_replace(unnest(string_split(line, ',')), '^\s+|\s+$', '', 'g') AS entry FROM keyword_lists)
    WHERE entry <> ''
), tags AS (
    SELECT line_id, unnest(regexp_extract_all(lower(json_extract_string(j, '$.text')), '(?:^|[^\p{L}\p{N}_])#([\p{L}\p{N}_]+)', 1)) AS tag
    FROM e WHERE id IS NOT NULL
), tracked AS (
    SELECT * FROM e WHERE line_id IN (SELECT line_id FROM tags JOIN kw ON tags.tag = kw.word)
), r AS (
    SELECT json_extract_string(j, '$.user.lang') AS lang,
           CASE WHEN regexp_full_match(json_extract_string(j, '$.timestamp_ms'), '[0-9]+')
                 AND TRY_CAST(json_extract_string(j, '$.timestamp_ms') AS HUGEINT) <= 253402300799999
                THEN CAST(TRY_CAST(json_extract_string(j, '$.timestamp_ms') AS HUGEINT) // 1000 AS BIGINT) END AS event_s
    FROM tracked
)
SELECT make_timestamp(ws * 1000000) AS window_start,
       make_timestamp((ws + 420) * 1000000) AS window_end,
       lang, count(*) AS n
FROM (SELECT lang, event_s, (event_s // 180 - k) * 180 AS ws
      FROM r, range(3) AS t(k)
      WHERE event_s IS NOT NULL)
WHERE event_s < ws + 420
GROUP BY ALL
