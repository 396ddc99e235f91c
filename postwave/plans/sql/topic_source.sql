-- One row per record of topic 'tweets', all envelope columns unchanged.
SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp", "timestampType"
FROM post_messages
WHERE topic = 'tweets'
