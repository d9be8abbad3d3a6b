-- Each order with the customer's final address from the address snapshot.
WITH o AS (
    SELECT DISTINCT ON (topic, "partition", "offset") "partition", "offset",
           decode(key) AS customer, decode(value) AS ord
    FROM order_log WHERE key IS NOT NULL AND value IS NOT NULL
), snap AS (
    SELECT decode(key) AS customer, decode(value) AS address FROM address_log
    QUALIFY row_number() OVER (PARTITION BY key ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) = 1
)
SELECT o."partition", o."offset", o.customer, o.ord || ' send to ' || snap.address AS shipment
FROM o JOIN snap ON snap.customer = o.customer
WHERE snap.address IS NOT NULL
