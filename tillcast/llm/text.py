"""Column expressions over document texts and a distributed running total."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.session import materialize

WORD_BREAK = r"[\x20\x09-\x0D]+"


def filled(text: str | Column) -> Column:
    """The text, with null read as the empty text."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; letters outside ASCII keep their case.

    Texts without other letters (as many bytes as characters) take the faster built-in.
    """
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def words(text: Column) -> Column:
    """The words of a text, split at ASCII white space."""
    return F.array_remove(F.split(text, WORD_BREAK), "")


def with_total_before(rows: DataFrame, order: list[str], value: str | None, name: str) -> DataFrame:
    """Add the sum of ``value`` over all rows that come earlier in ``order``, as a long.

    With ``value`` None it counts rows, which numbers them from 0 without gaps. Rows are
    dealt out in ranges of ``order``; each range sums on its own and only one total for each
    range is added up centrally. Rows equal in ``order`` are told apart by their position in
    the input, so one key may hold any share of the rows. Pass narrow rows: they are written
    to the shared checkpoint folder once.
    """
    amount = F.lit(1) if value is None else F.col(value)
    narrow = materialize(rows.withColumn("_tie", F.monotonically_increasing_id()), "ordered-keys")
    ranged = materialize(narrow.repartitionByRange(*order, "_tie")
                         .withColumn("_range", F.spark_partition_id()), "ordered-ranges")
    ends = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy("_range").agg(F.sum(amount).alias("_sum"))
               .select("_range", F.coalesce(F.sum("_sum").over(ends), F.lit(0)).alias("_offset")))
    within = Window.partitionBy("_range").orderBy(*order, "_tie").rowsBetween(Window.unboundedPreceding, -1)
    return (ranged.withColumn("_within", F.coalesce(F.sum(amount).over(within), F.lit(0)))
            .join(F.broadcast(offsets), "_range")
            .withColumn(name, (F.col("_offset") + F.col("_within")).cast("long"))
            .drop("_range", "_tie", "_offset", "_within"))
