"""Text preview of a table: a header row and the first rows in key order.

Only ``n - 1`` rows are taken (Spark plans this as a top-k, not a full sort)
and every value is rendered as text: timestamps as ``yyyy-MM-dd HH:mm:ss``
with the fraction of a second when it is not zero, numbers in their shortest
decimal form, NULL as a NULL element.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from obslake.functions.values import plain_decimal


def _as_text(df: DataFrame, name: str):
    c = F.col(name)
    dtype = df.schema[name].dataType
    if isinstance(dtype, T.TimestampType):
        return F.regexp_replace(F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS"), r"\.?0+$", "")
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return plain_decimal(c)
    return c.cast("string")


def text_preview(df: DataFrame, columns, n: int = 10, order=("location_id", "observed_at")):
    """``position int, values array<string>``: position 1 is the header."""
    spark = df.sparkSession
    columns = list(columns)
    header = spark.createDataFrame([(1, columns)], "position int, values array<string>")
    if n <= 1:
        return header.limit(max(n, 0))
    ordering = [F.col(c).asc_nulls_first() for c in order]
    top = df.select(*columns).orderBy(*ordering).limit(n - 1)
    body = top.select(
        (F.row_number().over(Window.orderBy(*ordering)) + 1).cast("int").alias("position"),
        F.array(*[_as_text(df, c) for c in columns]).alias("values"),
    )
    return header.unionByName(body)
