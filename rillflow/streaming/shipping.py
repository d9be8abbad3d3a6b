"""Order shipping while orders and addresses both keep arriving.

Both logs are read as one stream.  An order ships to the address current when
it was placed; without one it waits for the customer's next address.  Record
times decide and not arrival, so an address that comes late corrects orders
that were shipped elsewhere or waited.

A micro-batch looks at its own orders, and at stored ones only for customers
whose address changed.  It writes:

* ``orders`` and ``addresses``: what the logs brought, by batch;
* ``states``: new and changed states of orders, the latest one counts;
* ``log``: shipments as records keyed by customer.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.plans.shipping import orders_of, shipment, updates_of, with_address, with_next_address
from rillflow.session import work_dir
from rillflow.sources.logs import distinct_records
from rillflow.sources.outputs import as_records
from rillflow.streaming.common import BATCH_ID, read_log_stream, run_available, write_batch

ORDER = ["partition", "offset"]
STATE = [*ORDER, "customer", "ordered_at", "status", "address_at", "shipment"]


def order_states(placed: DataFrame, updates: DataFrame) -> DataFrame:
    """Each order as ``shipped``, ``released`` by a later address, or ``pending``."""
    found = with_address(placed, updates)
    kept = [*ORDER, "customer", F.col("timestamp").alias("ordered_at")]
    shipped = found.where(F.col("asof.address").isNotNull()).select(
        *kept, F.lit("shipped").alias("status"), "asof.address_at", shipment(F.col("order"), F.col("asof.address")).alias("shipment"))
    waiting = with_next_address(found.where(F.col("asof.address").isNull()).drop("asof"), updates)
    status = F.when(F.col("asof").isNull(), "pending").otherwise("released")
    return shipped.unionByName(waiting.select(*kept, status.alias("status"), F.col("asof.released_at").alias("address_at"),
                                              shipment(F.col("order"), F.col("asof.address")).alias("shipment")))


class OrderTables:
    """The stored tables of one fulfilment job, and the step that takes in a micro-batch."""

    def __init__(self, state_dir: str) -> None:
        self.orders, self.addresses, self.states, self.log = (os.path.join(state_dir, name) for name in ("orders", "addresses", "states", "log"))

    def take(self, logs: DataFrame, batch_id: int) -> None:
        """Work out the orders that a micro-batch brings or changes; a retried batch replaces its output."""
        spark = logs.sparkSession
        logs = distinct_records(logs)
        write_batch(orders_of(logs.where("is_order")), self.orders, batch_id)
        write_batch(updates_of(logs.where("NOT is_order")), self.addresses, batch_id)
        placed, updates = (spark.read.parquet(path).where(F.col(BATCH_ID) <= batch_id) for path in (self.orders, self.addresses))
        new = F.col(BATCH_ID) == batch_id
        moved = updates.where(new).select("customer").distinct()
        again = placed.where(~new).join(moved, "customer", "left_semi")
        affected = placed.where(new).unionByName(again).drop(BATCH_ID).dropDuplicates(ORDER)
        known = updates.drop(BATCH_ID).join(affected.select("customer").distinct(), "customer", "left_semi")
        states = order_states(affected, known)
        if batch_id:
            earlier = self._latest(spark, batch_id).join(moved.unionByName(placed.where(new).select("customer")).distinct(), "customer", "left_semi")
            states = states.select(STATE).subtract(earlier.select(STATE))
        write_batch(states, self.states, batch_id)
        changed = spark.read.schema(states.schema).parquet(f"{self.states}/{BATCH_ID}={batch_id}").where(F.col("shipment").isNotNull())
        write_batch(as_records(changed, "shipments", F.col("customer"), F.col("shipment"), F.col("ordered_at"), ties=ORDER), self.log, batch_id)

    def _latest(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        states = spark.read.parquet(self.states)
        if before is not None:
            states = states.where(F.col(BATCH_ID) < before)
        return states.groupBy(ORDER).agg(F.max_by(F.struct(*STATE[2:]), BATCH_ID).alias("s")).select(*ORDER, "s.*")

    def current(self, spark: SparkSession) -> DataFrame:
        """Every order with its state as known now."""
        return self._latest(spark)


def start_order_stream(spark: SparkSession, tables_dir: str, state_dir: str, max_files_per_trigger: int | None = None) -> OrderTables:
    """Take in all orders and addresses available, then stop; calling it again resumes from the checkpoint."""
    tables = OrderTables(state_dir)
    orders, addresses = (read_log_stream(spark, tables_dir, name, max_files_per_trigger) for name in ("order_log", "address_log"))
    both = orders.withColumn("is_order", F.lit(True)).unionByName(addresses.withColumn("is_order", F.lit(False)))
    run_available(both.writeStream.foreachBatch(tables.take), os.path.join(state_dir, "checkpoints", "orders"))
    return tables


def order_fulfilment_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order with its state: shipped at once, released by a later address, or pending."""
    return start_order_stream(spark, tables_dir, work_dir(spark, "order-fulfilment-stream")).current(spark)


def shipping_asof_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The as-of shipping job run continuously over both logs."""
    tables = start_order_stream(spark, tables_dir, work_dir(spark, "shipping-asof-stream"))
    return tables.current(spark).where("status = 'shipped'").select(*ORDER, "customer", "shipment")
