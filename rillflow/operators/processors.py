"""A caller's own record-by-record code, run over a log from one SQL statement.

:func:`register_processor` makes a class available as a table function.  The
statement names the log, its key and its order::

    SELECT * FROM number_long_orders(
        TABLE(SELECT * FROM orders) PARTITION BY key ORDER BY (timestamp, partition, offset))

Spark brings each key's records together in that order and hands them to a
``RecordProcessor`` of their own, one at a time, so nothing that the code
remembers reaches another key and no key has to fit in memory.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Row, SparkSession
from pyspark.sql.functions import udtf


class RecordProcessor:
    """Code for the records of one key; a new object serves each key."""

    def open(self) -> None:
        """Called before the first record."""

    def process(self, record: Row) -> Iterable[tuple]:
        """The rows to forward for one record: none, one or many."""
        raise NotImplementedError

    def close(self) -> None:
        """Called after the last record, also when ``process`` failed."""


def register_processor(spark: SparkSession, name: str, processor: type[RecordProcessor], columns: str) -> None:
    """Make ``processor`` a table function ``name`` whose rows have ``columns``, a schema such as ``"id bigint, n int"``."""
    class Records:
        def __init__(self) -> None:
            self._code: RecordProcessor | None = None

        def eval(self, record: Row) -> Iterable[tuple]:
            if self._code is None:
                self._code = processor()
                self._code.open()
            try:
                yield from self._code.process(record)
            except Exception:
                self.terminate()
                raise

        def terminate(self) -> None:
            code, self._code = self._code, None
            if code is not None:
                code.close()

    spark.udtf.register(name, udtf(Records, returnType=columns))
