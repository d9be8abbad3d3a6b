"""Orders and addresses that arrive in any order end in the same state."""

from __future__ import annotations

import os
import random

import pytest

from rillflow.plans.shipping import pending_shipments, shipping_asof
from rillflow.streaming.shipping import start_order_stream
from tests.logs import write_log


@pytest.mark.parametrize("seed", [1, 2])
def test_addresses_reach_orders_whatever_arrives_first(spark, scratch, seed):
    """Made-up logs dealt to files at random, read one file of each a batch, with a stop between."""
    pick = random.Random(seed)
    orders = [("order", i % 2, i, pick.randrange(90), f"c{i % 9}" if i % 17 else None, f"o{i}" if i % 19 else None) for i in range(120)]
    addresses = [("address", 0, i, pick.randrange(90), f"c{i % 8}", pick.choice([None, f"street {i}"])) for i in range(40)]
    stored, arriving, state = (os.path.join(scratch, x) for x in ("stored", "arriving", "state"))
    write_log(stored, "order_log", orders)
    write_log(stored, "address_log", addresses)
    for rows in (orders, addresses):
        pick.shuffle(rows)
    for k in range(3):
        write_log(arriving, f"order_log-{k}", orders[k * 40:(k + 1) * 40] + orders[:3])
        write_log(arriving, f"address_log-{k}", addresses[k * 14:(k + 1) * 14] + addresses[:3])
        if k:
            tables = start_order_stream(spark, arriving, state, max_files_per_trigger=1)
    found = {(r.partition, r.offset): r for r in tables.current(spark).collect()}
    shipped = {(r.partition, r.offset): r.shipment for r in shipping_asof(spark, stored).collect()}
    waiting = {(r.partition, r.offset): (r.released_at, r.shipment) for r in pending_shipments(spark, stored).collect()}
    assert {k: r.shipment for k, r in found.items() if r.status == "shipped"} == shipped
    assert {k: (r.address_at, r.shipment) for k, r in found.items() if r.status != "shipped"} == waiting
    assert all((r.status == "pending") == (r.shipment is None) for r in found.values())
    assert all(r.address_at <= r.ordered_at for r in found.values() if r.status == "shipped")
    log = spark.read.parquet(f"{state}/log").selectExpr("CAST(key AS STRING) AS key", "row.customer").collect()
    assert log and all(r.key == r.customer for r in log)
