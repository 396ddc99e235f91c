-- One row per record of the topics 'tweets' and 'tweets_eu', whatever the reader count.
SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp", "timestampType"
FROM post_messages
WHERE topic IN ('tweets', 'tweets_eu')
