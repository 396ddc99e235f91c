-- Feed lines that are not posts, counted per kind.
WITH d AS (
    SELECT line_id, line, CASE WHEN json_valid(line) THEN CASE WHEN json_type(line) = 'OBJECT' THEN line END END AS j
    FROM feed_lines
), e AS (
    SELECT *,
        CASE WHEN json_type(j, '$.id') IN ('BIGINT', 'UBIGINT')
              AND TRY_CAST(json_extract_string(j, '$.id') AS HUGEINT) <= 9223372036854775807
             THEN CAST(json_extract_string(j, '$.id') AS BIGINT) END AS id
    FROM d
)
SELECT kind, count(*) AS n FROM (
    SELECT CASE WHEN regexp_full_match(line, '[ \t\n\r\f\x0B]*') THEN 'blank'
                WHEN j IS NULL THEN 'broken'
                WHEN json_keys(j)[1] IN ('delete', 'limit', 'scrub_geo', 'warning') THEN json_keys(j)[1]
                ELSE 'other' END AS kind
    FROM e WHERE id IS NULL
) GROUP BY kind
