-- Posts the sentiment job cannot process, with the first reason that applies.
WITH r AS (
    SELECT DISTINCT ON (topic, "partition", "offset") "partition", "offset", decode(value) AS t FROM post_log
), j AS (
    SELECT "partition", "offset",
           j IS NOT NULL AS obj, j AS t
    FROM (SELECT *, CASE WHEN json_valid(t) THEN CASE WHEN json_type(t) = 'OBJECT' THEN t END END AS j FROM r)
), f AS (
    SELECT "partition", "offset", obj,
           CASE WHEN obj THEN json_type(t, '$.Retweet') END AS rt_type,
           CASE WHEN obj THEN json_extract(t, '$.Retweet') END AS rt,
           CASE WHEN obj THEN json_extract_string(t, '$.Lang') END AS lang
    FROM j
)
SELECT "partition", "offset",
       CASE WHEN NOT obj THEN 'malformed'
            WHEN rt_type IS DISTINCT FROM 'BOOLEAN' THEN 'null_retweet'
            ELSE 'null_lang' END AS reason
FROM f
WHERE NOT obj OR rt_type IS DISTINCT FROM 'BOOLEAN' OR (CAST(rt AS BOOLEAN) = false AND lang IS NULL)
