-- Per topic partition: distinct records, offset range and arrival-time range.
WITH r AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM post_messages)
SELECT topic, "partition", count(*) AS records, min("offset") AS min_offset, max("offset") AS max_offset,
       min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp
FROM r GROUP BY topic, "partition"
