-- Each record of topic 'tweets' with its payload decoded as UTF-8 text.
SELECT DISTINCT topic, "partition", "offset", decode(value) AS value
FROM post_messages
WHERE topic = 'tweets'
