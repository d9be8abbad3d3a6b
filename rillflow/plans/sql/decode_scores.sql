-- Accepted score records: JSON objects with a score and a player id.
WITH s AS (
    SELECT DISTINCT ON (topic, "partition", "offset") "partition", "offset", "timestamp", decode(value) AS t
    FROM score_log WHERE value IS NOT NULL
), sj AS (
    SELECT "partition", "offset", "timestamp",
           TRY_CAST(json_extract_string(t, '$.player_id') AS BIGINT) AS player_id,
           TRY_CAST(json_extract_string(t, '$.product_id') AS BIGINT) AS product_id,
           TRY_CAST(json_extract_string(t, '$.score') AS DOUBLE) AS score
    FROM (SELECT * EXCLUDE (t), CASE WHEN json_valid(t) THEN CASE WHEN json_type(t) = 'OBJECT' THEN t END END AS t FROM s) WHERE t IS NOT NULL
)
SELECT * FROM sj WHERE score IS NOT NULL AND player_id IS NOT NULL
