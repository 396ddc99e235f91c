-- Valid delimited records with their nineteen typed fields.
WITH m AS (
    SELECT DISTINCT topic, "partition", "offset", "timestamp", decode(value) AS v
    FROM record_messages
), s AS (
    SELECT *, string_split(v, ' !& ') AS f FROM m
), p AS (
    SELECT *,
        regexp_extract(f[7], '^([A-Za-z]+) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) ([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2}) (\S+) ([0-9]{4})$',
                       ['wd', 'mon', 'dd', 'hh', 'mi', 'ss', 'zone', 'yyyy']) AS c,
        regexp_extract(f[19], '^([A-Za-z]+) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) ([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2}) (\S+) ([0-9]{4})$',
                       ['wd', 'mon', 'dd', 'hh', 'mi', 'ss', 'zone', 'yyyy']) AS u
    FROM s
), t AS (
    SELECT p.*,
        try_strptime(c.yyyy || '-' || c.mon || '-' || c.dd || ' ' || c.hh || ':' || c.mi || ':' || c.ss, '%Y-%b-%d %H:%M:%S') AS c_wall,
        try_strptime(u.yyyy || '-' || u.mon || '-' || u.dd || ' ' || u.hh || ':' || u.mi || ':' || u.ss, '%Y-%b-%d %H:%M:%S') AS u_wall,
        zc.utc_offset_minutes AS c_off, zu.utc_offset_minutes AS u_off
    FROM p
    LEFT JOIN zone_offsets zc ON zc.zone_name = nullif(c.zone, '')
    LEFT JOIN zone_offsets zu ON zu.zone_name = nullif(u.zone, '')
), k AS (
    SELECT *,
        c_wall - to_minutes(CAST(c_off AS BIGINT)) AS created,
        u_wall - to_minutes(CAST(u_off AS BIGINT)) AS user_created,
        CASE WHEN v IS NULL THEN 'null_value'
             WHEN len(f) <> 19 THEN 'field_count'
             WHEN NOT ((regexp_full_match(f[1], '-?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL) AND (regexp_full_match(f[3], '-?[0-9]+') AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL) AND (regexp_full_match(f[4], '-?[0-9]+') AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL) AND (regexp_full_match(f[8], '-?[0-9]+') AND TRY_CAST(f[8] AS BIGINT) IS NOT NULL) AND (regexp_full_match(f[9], '-?[0-9]+') AND TRY_CAST(f[9] AS BIGINT) IS NOT NULL) AND (regexp_full_match(f[10], '-?[0-9]+') AND TRY_CAST(f[10] AS BIGINT) IS NOT NULL) AND (regexp_full_match(f[15], '-?[0-9]+') AND TRY_CAST(f[15] AS BIGINT) IS NOT NULL) AND (regexp_full_match(f[16], '-?[0-9]+') AND TRY_CAST(f[16] AS BIGINT) IS NOT NULL) AND (regexp_full_match(f[17], '-?[0-9]+') AND TRY_CAST(f[17] AS BIGINT) IS NOT NULL) AND (regexp_full_match(f[18], '-?[0-9]+') AND TRY_CAST(f[18] AS BIGINT) IS NOT NULL)) THEN 'bad_number'
             WHEN c_wall IS NULL OR u_wall IS NULL THEN 'bad_date'
             WHEN c_off IS NULL OR u_off IS NULL THEN 'unknown_zone' END AS reason
    FROM t
), valid AS (
    SELECT topic, "partition", "offset", "timestamp",
        CAST(f[1] AS BIGINT) AS tweetId, nullif(f[2], 'null') AS text,
        CAST(f[3] AS BIGINT) AS favoriteCount, CAST(f[4] AS BIGINT) AS retweetCount,
        nullif(f[5], 'null') AS geoLocation, nullif(f[6], 'null') AS language, created AS createdAt,
        CAST(f[8] AS BIGINT) AS inReplyToStatusId, CAST(f[9] AS BIGINT) AS inReplyToUserId,
        CAST(f[10] AS BIGINT) AS userId, nullif(f[11], 'null') AS userName,
        nullif(f[12], 'null') AS userDescription, nullif(f[13], 'null') AS userUrl,
        nullif(f[14], 'null') AS userLocation, CAST(f[15] AS BIGINT) AS userFollowersCount,
        CAST(f[16] AS BIGINT) AS userFriendsCount, CAST(f[17] AS BIGINT) AS userFavouritesCount,
        CAST(f[18] AS BIGINT) AS userStatusesCount, user_created AS userCreatedAt
    FROM k WHERE reason IS NULL
)
SELECT topic, "partition", "offset", tweetId, text, favoriteCount, retweetCount, geoLocation, language, createdAt, inReplyToStatusId, inReplyToUserId, userId, userName, userDescription, userUrl, userLocation, userFollowersCount, userFriendsCount, userFavouritesCount, userStatusesCount, userCreatedAt FROM valid
