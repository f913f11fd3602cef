"""Handling of non-finite doubles, and quartiles with bounded aggregation state."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def finite_or_null(value: str) -> Column:
    """Cast a number to double, replacing NaN and infinity with null."""
    return expr(f"if(abs(double({value})) < double('inf'), double({value}), NULL)")


def rounded_quartiles(value: str, weight: str = "1", digits: int = 5) -> Column:
    """Aggregate values to their three quartiles after rounding to `digits` significant digits.

    An exact percentile buffers every distinct value in its group, and an approximate sketch depends
    on merge order. Rounding first bounds the cardinality and keeps the result deterministic.
    """
    double_value = f"cast({value} AS double)"
    scale = f"pow(10, {digits - 1} - floor(log10(abs({double_value}))))"
    rounded = f"if({double_value} = 0, 0D, rint({double_value} * {scale}) / {scale})"
    return expr(f"percentile({rounded}, array(0.25, 0.5, 0.75), {weight})")
