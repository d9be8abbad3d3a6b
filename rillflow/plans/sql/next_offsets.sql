-- Resume position per topic and partition: highest offset read plus one.
SELECT topic, "partition", max("offset") + 1 AS next_offset FROM score_log GROUP BY topic, "partition"
