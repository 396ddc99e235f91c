-- Distinct keywords of all keyword files: split on commas, trimmed, non-empty, leading '#' removed, lower-cased, then '#' added.
WITH e AS (
    SELECT regexp_replace(unnest(string_split(line, ',')), '^\s+|\s+$', '', 'g') AS entry FROM keyword_lists
)
SELECT DISTINCT '#' || lower(regexp_replace(entry, '^#+', '')) AS keyword FROM e WHERE entry <> ''
