"""Long orders of each customer, numbered by record code that a SQL statement runs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from rillflow.operators.processors import RecordProcessor, register_processor
from rillflow.sources.logs import key_text, read_log, value_text

STATEMENT = """
SELECT partition, offset, customer, seq_no, value
FROM number_long_orders(TABLE({orders}) PARTITION BY key ORDER BY (timestamp, partition, offset))
"""


class NumberLongValues(RecordProcessor):
    """Forwards records whose value has more than five UTF-16 code units, and numbers them."""

    def open(self) -> None:
        self.forwarded = 0

    def process(self, record: Row) -> Iterable[tuple]:
        if len(record.value.encode("utf-16-le", "surrogatepass")) > 2 * 5:
            self.forwarded += 1
            yield record.partition, record.offset, record.customer, self.forwarded, record.value


def numbered_long_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's orders with a value longer than five code units, numbered from 1 in the order they came.

    Records without a key or a value are left out.
    """
    register_processor(spark, "number_long_orders", NumberLongValues, "partition int, offset bigint, customer string, seq_no bigint, value string")
    orders = read_log(spark, tables_dir, "order_log").where("key IS NOT NULL AND value IS NOT NULL").select(
        "partition", "offset", "timestamp", "key", key_text().alias("customer"), value_text().alias("value"))
    return spark.sql(STATEMENT, orders=orders)
