-- Records of every post topic and of the delimited topic, payloads as text.
SELECT DISTINCT topic, "partition", "offset", decode(value) AS value FROM post_messages
UNION ALL
SELECT DISTINCT topic, "partition", "offset", decode(value) AS value FROM record_messages
