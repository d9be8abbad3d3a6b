-- Current twin per device: latest desired and latest reported side after all
-- events, with a shutdown signal (DESIRED, OFF) right after every report of
-- wind above 50 mph; events order by (record timestamp, offset, topic).
WITH r AS (
    SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp" AS rt,
           decode(key) AS device_id, decode(value) AS t
    FROM turbine_log
), j AS (
    SELECT topic, "offset", rt, device_id,
           json_extract_string(t, '$.timestamp') AS ts_text,
           TRY_CAST(json_extract_string(t, '$.wind_speed_mph') AS DOUBLE) AS wind,
           CASE WHEN json_extract_string(t, '$.power') IN ('ON', 'OFF') THEN json_extract_string(t, '$.power') END AS power,
           CASE WHEN json_extract_string(t, '$.type') IN ('REPORTED', 'DESIRED') THEN json_extract_string(t, '$.type') END AS type
    FROM (SELECT * EXCLUDE (t), CASE WHEN json_valid(t) THEN CASE WHEN json_type(t) = 'OBJECT' THEN t END END AS t FROM r) WHERE t IS NOT NULL
), ev AS (
    SELECT device_id, rt, "offset", topic, 0 AS sig, ts_text, wind, power, type FROM j
    UNION ALL
    SELECT device_id, rt, "offset", topic, 1 AS sig, ts_text, wind, 'OFF', 'DESIRED' FROM j
    WHERE topic = 'reported-state-events' AND wind > 50
), des AS (
    SELECT device_id, ts_text, wind, power FROM ev WHERE type = 'DESIRED'
    QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY rt DESC, "offset" DESC, topic DESC, sig DESC) = 1
), rep AS (
    SELECT device_id, ts_text, wind, power FROM ev WHERE type = 'REPORTED'
    QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY rt DESC, "offset" DESC, topic DESC, sig DESC) = 1
), devices AS (SELECT DISTINCT device_id FROM ev WHERE type IS NOT NULL AND device_id IS NOT NULL)
SELECT devices.device_id, des.ts_text AS desired_timestamp, des.wind AS desired_wind, des.power AS desired_power,
       rep.ts_text AS reported_timestamp, rep.wind AS reported_wind, rep.power AS reported_power
FROM devices LEFT JOIN des USING (device_id) LEFT JOIN rep USING (device_id)
