-- Each order with the customer's address current when it was placed; an
-- address at the same timestamp counts as earlier; a removed address drops it.
WITH o AS (
    SELECT DISTINCT ON (topic, "partition", "offset") "partition", "offset", "timestamp",
           decode(key) AS customer, decode(value) AS ord
    FROM order_log WHERE key IS NOT NULL AND value IS NOT NULL
), a AS (
    SELECT DISTINCT ON (topic, "partition", "offset") decode(key) AS customer, "timestamp" AS ts,
           "partition" AS ap, "offset" AS ao, decode(value) AS address
    FROM address_log
), al AS (
    SELECT * FROM a QUALIFY row_number() OVER (PARTITION BY customer, ts ORDER BY ap DESC, ao DESC) = 1
)
SELECT o."partition", o."offset", o.customer, o.ord || ' send to ' || al.address AS shipment
FROM o ASOF JOIN al ON al.customer = o.customer AND o."timestamp" >= al.ts
WHERE al.address IS NOT NULL
