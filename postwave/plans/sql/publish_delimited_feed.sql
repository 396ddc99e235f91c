-- Feed posts with a tracked hashtag, encoded as delimited records.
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
), flat AS (
    SELECT line_id, id AS tweetId,
        json_extract_string(j, '$.text') AS text,
        CASE WHEN json_type(j, '$.favorite_count') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(j, '$.favorite_count') AS HUGEINT) BETWEEN -9223372036854775808 AND 9223372036854775807 THEN CAST(json_extract_string(j, '$.favorite_count') AS BIGINT) END AS favoriteCount,
        CASE WHEN json_type(j, '$.retweet_count') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(j, '$.retweet_count') AS HUGEINT) BETWEEN -9223372036854775808 AND 9223372036854775807 THEN CAST(json_extract_string(j, '$.retweet_count') AS BIGINT) END AS retweetCount,
        CASE WHEN json_type(j, '$.geo.coordinates[0]') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
              AND json_type(j, '$.geo.coordinates[1]') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
             THEN 'GeoLocation{latitude=' || CAST(CAST(json_extract(j, '$.geo.coordinates[0]') AS DOUBLE) AS VARCHAR)
                  || ', longitude=' || CAST(CAST(json_extract(j, '$.geo.coordinates[1]') AS DOUBLE) AS VARCHAR) || '}' END AS geoLocation,
        json_extract_string(j, '$.lang') AS language,
        (SELECT try_strptime(g.yyyy || '-' || g.mon || '-' || g.dd || ' ' || g.hh || ':' || g.mi || ':' || g.ss, '%Y-%b-%d %H:%M:%S')
             - to_minutes(CAST((CASE WHEN g.sign = '-' THEN -1 ELSE 1 END) * (TRY_CAST(g.oh AS INTEGER) * 60 + TRY_CAST(g.om AS INTEGER)) AS BIGINT))
        FROM (SELECT regexp_extract(json_extract_string(j, '$.created_at'), '^([A-Za-z]+) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) ([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2}) ([+-])([0-9]{2})([0-9]{2}) ([0-9]{4})$',
              ['wd', 'mon', 'dd', 'hh', 'mi', 'ss', 'sign', 'oh', 'om', 'yyyy']) AS g)) AS createdAt,
        coalesce(CASE WHEN json_type(j, '$.in_reply_to_status_id') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(j, '$.in_reply_to_status_id') AS HUGEINT) BETWEEN -9223372036854775808 AND 9223372036854775807 THEN CAST(json_extract_string(j, '$.in_reply_to_status_id') AS BIGINT) END, -1) AS inReplyToStatusId,
        coalesce(CASE WHEN json_type(j, '$.in_reply_to_user_id') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(j, '$.in_reply_to_user_id') AS HUGEINT) BETWEEN -9223372036854775808 AND 9223372036854775807 THEN CAST(json_extract_string(j, '$.in_reply_to_user_id') AS BIGINT) END, -1) AS inReplyToUserId,
        CASE WHEN json_type(j, '$.user.id') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(j, '$.user.id') AS HUGEINT) BETWEEN -9223372036854775808 AND 9223372036854775807 THEN CAST(json_extract_string(j, '$.user.id') AS BIGINT) END AS userId,
        json_extract_string(j, '$.user.name') AS userName,
        json_extract_string(j, '$.user.description') AS userDescription,
        json_extract_string(j, '$.user.url') AS userUrl,
        json_extract_string(j, '$.user.location') AS userLocation,
        CASE WHEN json_type(j, '$.user.followers_count') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(j, '$.user.followers_count') AS HUGEINT) BETWEEN -9223372036854775808 AND 9223372036854775807 THEN CAST(json_extract_string(j, '$.user.followers_count') AS BIGINT) END AS userFollowersCount,
        CASE WHEN json_type(j, '$.user.friends_count') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(j, '$.user.friends_count') AS HUGEINT) BETWEEN -9223372036854775808 AND 9223372036854775807 THEN CAST(json_extract_string(j, '$.user.friends_count') AS BIGINT) END AS userFriendsCount,
        CASE WHEN json_type(j, '$.user.favourites_count') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(j, '$.user.favourites_count') AS HUGEINT) BETWEEN -9223372036854775808 AND 9223372036854775807 THEN CAST(json_extract_string(j, '$.user.favourites_count') AS BIGINT) END AS userFavouritesCount,
        CASE WHEN json_type(j, '$.user.statuses_count') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(j, '$.user.statuses_count') AS HUGEINT) BETWEEN -9223372036854775808 AND 9223372036854775807 THEN CAST(json_extract_string(j, '$.user.statuses_count') AS BIGINT) END AS userStatusesCount,
        (SELECT try_strptime(g.yyyy || '-' || g.mon || '-' || g.dd || ' ' || g.hh || ':' || g.mi || ':' || g.ss, '%Y-%b-%d %H:%M:%S')
             - to_minutes(CAST((CASE WHEN g.sign = '-' THEN -1 ELSE 1 END) * (TRY_CAST(g.oh AS INTEGER) * 60 + TRY_CAST(g.om AS INTEGER)) AS BIGINT))
        FROM (SELECT regexp_extract(json_extract_string(j, '$.user.created_at'), '^([A-Za-z]+) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) ([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2}) ([+-])([0-9]{2})([0-9]{2}) ([0-9]{4})$',
              ['wd', 'mon', 'dd', 'hh', 'mi', 'ss', 'sign', 'oh', 'om', 'yyyy']) AS g)) AS userCreatedAt
    FROM tracked
)
SELECT line_id, concat_ws(' !& ', coalesce(CAST(tweetId AS VARCHAR), 'null'), coalesce(CAST(text AS VARCHAR), 'null'), coalesce(CAST(favoriteCount AS VARCHAR), 'null'), coalesce(CAST(retweetCount AS VARCHAR), 'null'), coalesce(CAST(geoLocation AS VARCHAR), 'null'), coalesce(CAST(language AS VARCHAR), 'null'), coalesce(strftime(createdAt, '%a %b %d %H:%M:%S UTC %Y'), 'null'), coalesce(CAST(inReplyToStatusId AS VARCHAR), 'null'), coalesce(CAST(inReplyToUserId AS VARCHAR), 'null'), coalesce(CAST(userId AS VARCHAR), 'null'), coalesce(CAST(userName AS VARCHAR), 'null'), coalesce(CAST(userDescription AS VARCHAR), 'null'), coalesce(CAST(userUrl AS VARCHAR), 'null'), coalesce(CAST(userLocation AS VARCHAR), 'null'), coalesce(CAST(userFollowersCount AS VARCHAR), 'null'), coalesce(CAST(userFriendsCount AS VARCHAR), 'null'), coalesce(CAST(userFavouritesCount AS VARCHAR), 'null'), coalesce(CAST(userStatusesCount AS VARCHAR), 'null'), coalesce(strftime(userCreatedAt, '%a %b %d %H:%M:%S UTC %Y'), 'null')) AS value FROM flat
