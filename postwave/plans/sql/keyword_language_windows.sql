-- Language windows over records that carry a tracked hashtag.
WITH m AS (
    SELECT DISTINCT topic, "partition", "offset", decode(value) AS v
    FROM post_messages WHERE topic = 'tweets'
), d AS (
    SELECT *, CASE WHEN json_valid(v) THEN CASE WHEN json_type(v) = 'OBJECT' THEN v END END AS j FROM m
), e AS (
    SELECT topic, "partition", "offset",
        CASE WHEN json_type(j, '$.id') IN ('BIGINT', 'UBIGINT')
              AND TRY_CAST(json_extract_string(j, '$.id') AS HUGEINT) <= 9223372036854775807
             THEN CAST(json_extract_string(j, '$.id') AS BIGINT) END AS id,
        json_extract_string(j, '$.text') AS text,
        json_extract_string(j, '$.user.lang') AS lang,
        CASE WHEN regexp_full_match(json_extract_string(j, '$.timestamp_ms'), '[0-9]+')
              AND TRY_CAST(json_extract_string(j, '$.timestamp_ms') AS HUGEINT) <= 253402300799999
             THEN CAST(TRY_CAST(json_extract_string(j, '$.timestamp_ms') AS HUGEINT) // 1000 AS BIGINT) END AS event_s
    FROM d
), tags AS (
    SELECT DISTINCT topic, "partition", "offset",
        unnest(regexp_extract_all(lower(text), '(?:^|[^\p{L}\p{N}_])#([\p{L}\p{N}_]+)', 1)) AS tag
    FROM e
), kw AS (
    SELECT DISTINCT lower(regexp_replace(entry, '^#+', '')) AS word
    FROM (SELECT regexp_replace(unnest(string_split(line, ',')), '^\s+|\s+$', '', 'g') AS entry FROM keyword_lists)
    WHERE entry <> ''
), hits AS (
    SELECT tags.* FROM tags JOIN kw ON tags.tag = kw.word
)
, kept AS (
    SELECT e.* FROM e WHERE EXISTS (SELECT 1 FROM hits h WHERE h.topic = e.topic AND h."partition" = e."partition" AND h."offset" = e."offset")
)
SELECT make_timestamp(ws * 1000000) AS window_start,
       make_timestamp((ws + 420) * 1000000) AS window_end,
       lang, count(*) AS n
FROM (SELECT lang, event_s, (event_s // 180 - k) * 180 AS ws
      FROM (SELECT lang, event_s FROM kept) AS r, range(3) AS t(k)
      WHERE event_s IS NOT NULL)
WHERE event_s < ws + 420
GROUP BY ALL
