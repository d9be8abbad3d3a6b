"""Order shipping: attach the customer's address to each order.

``order_log`` holds orders as plain text keyed by customer id;
``address_log`` is a changelog of shipping addresses keyed the same way (a
null value removes the address).  Two joins are offered:

* as of the order: the address current when the order was placed (a later
  move never rewrites an earlier shipment);
* from a replicated snapshot: the customer's final address, whatever the
  times, looked up in a table copied to every worker when it is small enough.

Keys and values are compared byte for byte as text: no trimming, case kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.operators.changelog import asof_lookup, latest_per_key
from rillflow.operators.joins import lookup_join
from rillflow.sources.logs import key_text, read_log, read_table, value_text
from rillflow.sources.outputs import output_folder, publish, write_part

SEPARATOR = " send to "


def orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders_of(read_log(spark, tables_dir, "order_log"))


def orders_of(log: DataFrame) -> DataFrame:
    """Orders with a customer key and a value: partition, offset, timestamp, customer, order."""
    return (log.where(F.col("key").isNotNull() & F.col("value").isNotNull())
            .select("partition", "offset", "timestamp", key_text().alias("customer"), value_text().alias("order")))


def address_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Address changes; copied records may stay, as they change no latest address."""
    return updates_of(read_table(spark, tables_dir, "address_log"))


def updates_of(log: DataFrame) -> DataFrame:
    return log.select(key_text().alias("customer"), "timestamp", F.col("partition").alias("a_partition"),
                      F.col("offset").alias("a_offset"), value_text().alias("address"))


def shipment(order, address):
    return F.concat(order, F.lit(SEPARATOR), address)


def publish_shipments(shipments: DataFrame, output: str | None = None) -> DataFrame:
    """Write shipments to the shipments log, keyed by customer and in the order of the orders."""
    return publish(shipments, output_folder(shipments, "shipments", output), "shipments", F.col("customer"), F.col("shipment"),
                   "timestamp", ["partition", "offset"], ["timestamp"])


def with_address(placed: DataFrame, updates: DataFrame) -> DataFrame:
    """All orders; ``asof`` holds the customer's latest address row when the order was placed."""
    updates = updates.withColumn("address_at", F.col("timestamp"))
    return asof_lookup(placed, updates, "customer", "timestamp", ["partition", "offset"], ["a_partition", "a_offset"], ["address", "address_at"])


def with_next_address(waiting: DataFrame, updates: DataFrame) -> DataFrame:
    """Waiting orders; ``asof`` holds the first address that the customer has after the order, if any.

    The first address after an order is the latest one before it when time
    runs backwards, so the same lookup finds it.
    """
    later = updates.where(F.col("address").isNotNull()).select(
        "customer", F.timestamp_micros(-F.unix_micros("timestamp")).alias("back"), "address", F.col("timestamp").alias("released_at"),
        (-F.col("a_partition")).alias("a_partition"), (-F.col("a_offset")).alias("a_offset"))
    waiting = waiting.withColumn("back", F.timestamp_micros(-F.unix_micros("timestamp") - 1))
    return asof_lookup(waiting, later, "customer", "back", ["partition", "offset"], ["a_partition", "a_offset"], ["address", "released_at"]).drop("back")


def orders_with_address(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_address(orders(spark, tables_dir), address_updates(spark, tables_dir))


def shipping_asof(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Each order with the customer's address current when it was placed."""
    found = orders_with_address(spark, tables_dir).where(F.col("asof.address").isNotNull())
    return publish_shipments(found.select("partition", "offset", "timestamp", "customer",
                                          shipment(F.col("order"), F.col("asof.address")).alias("shipment")), output)


def pending_shipments(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Orders placed without a current address, with the later address that released them, if any."""
    waiting = orders_with_address(spark, tables_dir).where(F.col("asof.address").isNull())
    reason = F.when(F.col("asof").isNull(), "unknown").otherwise("removed")
    waiting = waiting.select("partition", "offset", "customer", "timestamp", "order", reason.alias("reason"))
    found = with_next_address(waiting, address_updates(spark, tables_dir))
    rows = found.select("partition", "offset", "customer", F.col("timestamp").alias("ordered_at"), "reason", "asof.released_at",
                        shipment(F.col("order"), F.col("asof.address")).alias("shipment"))
    folder = output_folder(rows, "pending-shipments", output)
    rows = write_part(rows, folder, "orders")
    publish(rows.where(F.col("shipment").isNotNull()), folder, "shipments", F.col("customer"), F.col("shipment"), "released_at",
            ["partition", "offset"])
    return rows


def address_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final address per customer; removed addresses are gone."""
    latest = latest_per_key(address_updates(spark, tables_dir), "customer", ["timestamp", "a_partition", "a_offset"],
                            ["address"], key_name="customer")
    return latest.where(F.col("address").isNotNull())


def shipping_global(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Each order with the customer's final address from a replicated snapshot."""
    joined = lookup_join(orders(spark, tables_dir), address_snapshot(spark, tables_dir), "customer")
    return publish_shipments(joined.select("partition", "offset", "timestamp", "customer",
                                           shipment(F.col("order"), F.col("address")).alias("shipment")), output)
