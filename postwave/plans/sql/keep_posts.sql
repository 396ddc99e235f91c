-- Feed lines that are posts (JSON objects with an integer id).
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
SELECT line_id, id, line FROM e WHERE id IS NOT NULL
