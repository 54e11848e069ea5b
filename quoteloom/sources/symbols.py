"""The set of symbols that a job processes."""

from __future__ import annotations

from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from quoteloom import schemas
from quoteloom.functions.numbers import zero_if_null
from quoteloom.runtime import BROADCAST_BYTES
from quoteloom.sources.landed import create_dataframe

_BYTES_PER_ENTRY = 64
_NUM_SALT_BUCKETS = 16


class Symbols:
    """The distinct values of ``rows.company``. Matching is case- and whitespace-sensitive.

    The set grows with the market, so it is broadcast only if its estimated size is within the broadcast threshold.
    Larger sets use a salted join key to mitigate data skew from heavily traded symbols.
    """

    def __init__(self, rows: DataFrame, unique: bool = False):
        self.frame = (
            rows.select("company") if unique else rows.select("company").distinct()
        )

    @classmethod
    def of(cls, spark: SparkSession, names: Iterable[str]) -> Symbols:
        return cls(
            create_dataframe(
                spark, [(name,) for name in sorted(set(names))], schemas.SYMBOLS
            ),
            unique=True,
        )

    @cached_property
    def _size(self) -> Row:
        estimated_bytes = zero_if_null(
            F.sum(F.octet_length("company") + _BYTES_PER_ENTRY)
        )
        return self.frame.agg(
            F.count("company").alias("symbols"), estimated_bytes.alias("bytes")
        ).collect()[0]

    def count(self) -> int:
        return self._size.symbols

    def keep(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose company is in the set."""
        return self._match(rows, "left_semi")

    def drop(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose company is not in the set."""
        return self._match(rows, "left_anti")

    def _match(self, rows: DataFrame, how: str) -> DataFrame:
        if self._size.bytes <= BROADCAST_BYTES.of(rows.sparkSession):
            return rows.join(F.broadcast(self.frame), "company", how).select(
                *rows.columns
            )
        salted_df = rows.withColumn(
            "_salt", F.pmod(F.hash(*rows.columns), F.lit(_NUM_SALT_BUCKETS))
        )
        replicated_df = self.frame.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), F.lit(_NUM_SALT_BUCKETS - 1)))
        )
        return salted_df.join(replicated_df, ["company", "_salt"], how).select(
            *rows.columns
        )
