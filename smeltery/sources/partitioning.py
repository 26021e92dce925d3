"""Partitioning strategies that let reads and merges touch only the partitions they need."""

import datetime as dt
from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, lit, pmod, xxhash64, year


@dataclass(frozen=True)
class ByMonth:
    """Partitioning by calendar month, with labels like '202401' and 'none' for null dates."""

    column: str

    def label(self) -> Column:
        """Return an expression for each row's partition label."""
        month = year(self.column) * 100 + F.month(self.column)
        return coalesce(month.cast("string"), lit("none"))

    def labels_between(self, start: dt.date, end: dt.date) -> list[str]:
        """Return the partition labels covering the dates from `start` to `end`, inclusive."""
        months = range(12 * start.year + start.month - 1, 12 * end.year + end.month)
        return [str(month // 12 * 100 + month % 12 + 1) for month in months]

    def sized_for(self, table_bytes: int) -> "ByMonth":
        """Return self, since monthly partitioning does not depend on table size."""
        return self

    def as_stored(self, labels: Iterable[str]) -> "ByMonth":
        """Return self, since monthly partitioning is the same in every table version."""
        return self


@dataclass(frozen=True)
class ByHash:
    """Hash partitioning on a key, with labels like '5-of-64'.

    The bucket count doubles as the table grows, so updating one key rewrites about
    `bucket_bytes` regardless of table size.
    """

    column: str
    bucket_bytes: int = 64 * 2**20
    buckets: int = 1

    def label(self) -> Column:
        """Return an expression for each row's partition label."""
        bucket = pmod(xxhash64(self.column), self.buckets)
        return concat(bucket.cast("string"), lit(f"-of-{self.buckets}"))

    def sized_for(self, table_bytes: int) -> "ByHash":
        """Return a copy with the bucket count sized for a table of `table_bytes`."""
        return replace(
            self, buckets=2 ** (table_bytes // self.bucket_bytes).bit_length()
        )

    def as_stored(self, labels: Iterable[str]) -> "ByHash":
        """Return a copy with the bucket count inferred from existing partition labels."""
        return replace(
            self, buckets=max((int(n.rpartition("-")[2]) for n in labels), default=1)
        )


Partitioning = ByMonth | ByHash
