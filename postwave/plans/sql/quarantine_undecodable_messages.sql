-- Records that do not decode to a post, with the first reason that applies.
WITH m AS (
    SELECT DISTINCT topic, "partition", "offset", decode(value) AS v
    FROM post_messages WHERE topic = 'tweets'
), d AS (
    SELECT *, CASE WHEN json_valid(v) THEN CASE WHEN json_type(v) = 'OBJECT' THEN v END END AS j FROM m
), c AS (
    SELECT *,
        json_type(j, '$.id') IN ('BIGINT', 'UBIGINT')
            AND TRY_CAST(json_extract_string(j, '$.id') AS HUGEINT) <= 9223372036854775807 AS id_ok,
        coalesce(json_type(j, '$.user.id'), 'NULL') <> 'NULL'
            AND NOT coalesce(json_type(j, '$.user.id') IN ('BIGINT', 'UBIGINT')
                AND TRY_CAST(json_extract_string(j, '$.user.id') AS HUGEINT) <= 9223372036854775807, false)
          OR coalesce(json_type(j, '$.user.followers_count'), 'NULL') <> 'NULL'
            AND NOT coalesce(json_type(j, '$.user.followers_count') IN ('BIGINT', 'UBIGINT')
                AND TRY_CAST(json_extract_string(j, '$.user.followers_count') AS HUGEINT) BETWEEN -2147483648 AND 2147483647, false)
          OR coalesce(json_type(j, '$.user.friends_count'), 'NULL') <> 'NULL'
            AND NOT coalesce(json_type(j, '$.user.friends_count') IN ('BIGINT', 'UBIGINT')
                AND TRY_CAST(json_extract_string(j, '$.user.friends_count') AS HUGEINT) BETWEEN -2147483648 AND 2147483647, false)
          OR coalesce(json_type(j, '$.user.favourites_count'), 'NULL') <> 'NULL'
            AND NOT coalesce(json_type(j, '$.user.favourites_count') IN ('BIGINT', 'UBIGINT')
                AND TRY_CAST(json_extract_string(j, '$.user.favourites_count') AS HUGEINT) BETWEEN -2147483648 AND 2147483647, false)
          OR NOT coalesce(regexp_full_match(json_extract_string(j, '$.timestamp_ms'), '[0-9]+'), false) AS field_bad
    FROM d
), r AS (
    SELECT topic, "partition", "offset",
        CASE WHEN v IS NULL OR regexp_full_match(v, '[ \t\n\r\f\x0B]*') THEN 'empty'
             WHEN j IS NULL THEN 'malformed'
             WHEN NOT coalesce(id_ok, false) THEN 'not_a_post'
             WHEN field_bad THEN 'bad_field' END AS reason,
        v AS value
    FROM c
)
SELECT * FROM r WHERE reason IS NOT NULL
