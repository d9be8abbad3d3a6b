-- Per-patient minute pulse counts, open windows included.  Event time is the
-- payload instant, else the highest event time at lower offsets of the
-- partition; a pulse whose window end + 5 s is at or below the stream time at
-- its offset is late and not counted.
WITH r AS (
    SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset",
           decode(key) AS patient, decode(value) AS t
    FROM pulse_log
), j AS (
    SELECT *, json_extract_string(t, '$.timestamp') AS raw FROM (SELECT * EXCLUDE (t), CASE WHEN json_valid(t) THEN CASE WHEN json_type(t) = 'OBJECT' THEN t END END AS t FROM r)
    WHERE t IS NOT NULL
), ok AS (
    SELECT *, CASE WHEN raw IS NOT NULL THEN epoch_ms(CAST(raw AS TIMESTAMPTZ)) END AS pms FROM j
    WHERE raw IS NULL OR regexp_full_match(raw, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z')
), sc AS (
    SELECT *, max(pms) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM ok
), ev AS (
    SELECT *, coalesce(pms, prior) AS ems FROM sc WHERE coalesce(pms, prior) IS NOT NULL
), w AS (
    SELECT *, ems - (ems % 60000) AS ws,
           CASE WHEN prior IS NULL OR ems >= prior THEN ems ELSE prior END AS sms FROM ev
)
SELECT patient, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 60000) * 1000) AS window_end,
       count(*) AS pulse_count, make_timestamp(max(ems) * 1000) AS last_pulse_at
FROM w WHERE patient IS NOT NULL AND NOT (ws + 65000 <= sms)
GROUP BY patient, ws
