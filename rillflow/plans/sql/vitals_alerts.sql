-- Alerts: a closed minute window with at least 100 counted pulses and a fever
-- (above 100.4) of the same patient within 60 s of the window's last pulse.
WITH rx AS (SELECT '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z' AS pat),
pr AS (
    SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset",
           decode(key) AS patient, decode(value) AS t
    FROM pulse_log
), pj AS (
    SELECT *, json_extract_string(t, '$.timestamp') AS raw FROM (SELECT * EXCLUDE (t), CASE WHEN json_valid(t) THEN CASE WHEN json_type(t) = 'OBJECT' THEN t END END AS t FROM pr)
    WHERE t IS NOT NULL
), pok AS (
    SELECT *, CASE WHEN raw IS NOT NULL THEN epoch_ms(CAST(raw AS TIMESTAMPTZ)) END AS pms FROM pj, rx
    WHERE raw IS NULL OR regexp_full_match(raw, rx.pat)
), psc AS (
    SELECT *, max(pms) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM pok
), pev AS (
    SELECT *, coalesce(pms, prior) AS ems,
           CASE WHEN prior IS NULL OR coalesce(pms, prior) >= prior THEN coalesce(pms, prior) ELSE prior END AS sms
    FROM psc WHERE coalesce(pms, prior) IS NOT NULL
), pmax AS (
    SELECT topic, "partition", max(sms) AS part_ms FROM pev GROUP BY topic, "partition"
), win AS (
    SELECT patient, topic, "partition", ems - (ems % 60000) AS ws, count(*) AS cnt, max(ems) AS last_ms
    FROM pev WHERE NOT (ems - (ems % 60000) + 65000 <= sms)
    GROUP BY patient, topic, "partition", ems - (ems % 60000)
), high AS (
    SELECT win.* FROM win JOIN pmax USING (topic, "partition")
    WHERE win.ws + 65000 <= pmax.part_ms AND win.cnt >= 100
), tr AS (
    SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset",
           decode(key) AS patient, decode(value) AS t
    FROM body_temp_log
), tj AS (
    SELECT *, json_extract_string(t, '$.timestamp') AS raw,
           TRY_CAST(json_extract_string(t, '$.temperature') AS DOUBLE) AS temperature,
           json_extract_string(t, '$.unit') AS unit
    FROM (SELECT * EXCLUDE (t), CASE WHEN json_valid(t) THEN CASE WHEN json_type(t) = 'OBJECT' THEN t END END AS t FROM tr) WHERE t IS NOT NULL
), tok AS (
    SELECT *, CASE WHEN raw IS NOT NULL THEN epoch_ms(CAST(raw AS TIMESTAMPTZ)) END AS pms FROM tj, rx
    WHERE raw IS NULL OR regexp_full_match(raw, rx.pat)
), tsc AS (
    SELECT *, max(pms) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM tok
), fev AS (
    SELECT *, coalesce(pms, prior) AS ems FROM tsc
    WHERE coalesce(pms, prior) IS NOT NULL AND temperature IS NOT NULL AND temperature > 100.4
)
SELECT high.patient, make_timestamp(high.ws * 1000) AS window_start, CAST(high.cnt AS INTEGER) AS heart_rate,
       fev."partition" AS temp_partition, fev."offset" AS temp_offset, fev.raw AS temp_timestamp,
       fev.temperature, fev.unit
FROM high JOIN fev ON fev.patient = high.patient AND abs(fev.ems - high.last_ms) <= 60000
