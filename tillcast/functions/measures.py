"""Measure cleaning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def units_or_zero(measure: Column | str) -> Column:
    """The measure with null and NaN read as 0, so sums never turn null or NaN."""
    col = F.col(measure) if isinstance(measure, str) else measure
    return F.when(col.isNull() | F.isnan(col), F.lit(0.0)).otherwise(col).cast("double")
