-- Records whose undecoded payload text contains 'Artificial Intelligence'.
SELECT DISTINCT topic, "partition", "offset", decode(value) AS value
FROM post_messages
WHERE topic = 'tweets' AND contains(decode(value), 'Artificial Intelligence')
