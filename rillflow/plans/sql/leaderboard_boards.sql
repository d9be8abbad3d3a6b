-- Final top-3 board per game: accepted scores, the player version current at
-- the score's time, the live catalogue entry, then the three highest distinct
-- scores per game, each with its earliest (timestamp, partition, offset) row.
WITH s AS (
    SELECT DISTINCT ON (topic, "partition", "offset") "partition", "offset", "timestamp", decode(value) AS t
    FROM score_log WHERE value IS NOT NULL
), sj AS (
    SELECT "partition", "offset", "timestamp",
           TRY_CAST(json_extract_string(t, '$.score') AS DOUBLE) AS score,
           TRY_CAST(json_extract_string(t, '$.player_id') AS BIGINT) AS player_id,
           TRY_CAST(json_extract_string(t, '$.product_id') AS BIGINT) AS product_id
    FROM (SELECT * EXCLUDE (t), CASE WHEN json_valid(t) THEN CASE WHEN json_type(t) = 'OBJECT' THEN t END END AS t FROM s) WHERE t IS NOT NULL
), acc AS (
    SELECT * FROM sj WHERE score IS NOT NULL AND player_id IS NOT NULL
), pv AS (
    SELECT DISTINCT ON (topic, "partition", "offset") decode(key) AS k, "timestamp" AS ts,
           "partition" AS pp, "offset" AS po, decode(value) AS t
    FROM player_log
), pvl AS (
    SELECT k, ts,
           t IS NOT NULL AS live,
           TRY_CAST(json_extract_string(t, '$.id') AS BIGINT) AS pid,
           json_extract_string(t, '$.name') AS pname
    FROM (SELECT * EXCLUDE (t), CASE WHEN json_valid(t) THEN CASE WHEN json_type(t) = 'OBJECT' THEN t END END AS t FROM pv) QUALIFY row_number() OVER (PARTITION BY k, ts ORDER BY pp DESC, po DESC) = 1
), gv AS (
    SELECT DISTINCT ON (topic, "partition", "offset") decode(key) AS k, "timestamp" AS ts,
           "partition" AS pp, "offset" AS po, decode(value) AS t
    FROM product_log
), g AS (
    SELECT k,
           t IS NOT NULL AS live,
           TRY_CAST(json_extract_string(t, '$.id') AS BIGINT) AS gid,
           json_extract_string(t, '$.name') AS gname
    FROM (SELECT * EXCLUDE (t), CASE WHEN json_valid(t) THEN CASE WHEN json_type(t) = 'OBJECT' THEN t END END AS t FROM gv) QUALIFY row_number() OVER (PARTITION BY k ORDER BY ts DESC, pp DESC, po DESC) = 1
), enriched AS (
    SELECT a."timestamp", a."partition", a."offset", CAST(a.product_id AS VARCHAR) AS product_key,
           p.pid AS player_id, p.pname AS player_name, g.gid AS product_id, g.gname AS game_name, a.score
    FROM acc a
    ASOF JOIN pvl p ON p.k = CAST(a.player_id AS VARCHAR) AND a."timestamp" >= p.ts
    JOIN g ON g.k = CAST(a.product_id AS VARCHAR)
    WHERE p.live AND g.live
), firsts AS (
    SELECT *, score + 0.0 AS norm FROM enriched
    QUALIFY row_number() OVER (PARTITION BY product_key, score + 0.0
                               ORDER BY "timestamp", "partition", "offset") = 1
)
SELECT product_id, CAST(rank AS INTEGER) AS rank, player_id, player_name, game_name, score FROM (
    SELECT *, row_number() OVER (PARTITION BY product_key ORDER BY norm DESC) AS rank FROM firsts
) WHERE rank <= 3
