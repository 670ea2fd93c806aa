"""Estimates for the hours that a station's temperature series lacks.

A missing hour is the weighted mean of the station's readings at that hour of day,
and the hours beside it, over the days around.  Where those days hold none, it lies
between the nearest readings of the same hour of day before and after.  All of it is
windows over one station's hours, which hold one row each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from obslake.operators.timeseries import HOUR_US

_FINITE = 1.7976931348623157e308
# Weight of a reading by its distance in hours of the day, and the spans of days that are added up.
_BESIDE = {-1: 0.6, 0: 1.0, 1: 0.6}
_DAYS = (4, 15)


def readings(fact: DataFrame) -> DataFrame:
    """``location_id, hour`` (whole hours since 1970) and the finite temperature ``t``."""
    return fact.filter(
        F.col("location_id").isNotNull()
        & (F.col("observed_at") == F.date_trunc("hour", "observed_at"))
        & (F.abs("temperature_c") <= _FINITE)
    ).select("location_id", F.expr(f"unix_micros(observed_at) div {HOUR_US}").alias("hour"),
             F.col("temperature_c").alias("t"))


def _with_estimates(known: DataFrame) -> DataFrame:
    """``location_id, hour, estimate`` of every missing hour between a station's readings."""
    before = Window.partitionBy("location_id").orderBy("hour")
    point = F.struct("hour", "t")
    ends = known.withColumn("next", F.lead(point).over(before))
    hours = F.when(F.col("next.hour") > F.col("hour") + 1, F.sequence(F.col("hour") + 1, F.col("next.hour") - 1))

    def line(at):
        part = (at - F.col("hour")) / (F.col("next.hour") - F.col("hour"))
        return F.col("t") * (1 - part) + F.col("next.t") * part

    missing = ends.filter(hours.isNotNull()).select(
        "location_id", F.explode(F.transform(hours, lambda at: F.struct(at.alias("hour"), line(at).alias("line")))).alias("m")
    ).select("location_id", "m.*")
    shares = F.array(*[
        F.struct((F.col("hour") + by).alias("hour"), F.lit(w).alias("w"), (F.col("t") * w).alias("wt"),
                 (F.col("t") if by == 0 else F.lit(None).cast("double")).alias("t"))
        for by, w in _BESIDE.items()])
    every = known.select("location_id", F.inline(shares)).unionByName(missing, allowMissingColumns=True).groupBy(
        "location_id", "hour").agg(F.sum("w").alias("w"), F.sum("wt").alias("wt"), F.max("t").alias("t"),
                                   F.max("line").alias("line"))
    same_hour = Window.partitionBy("location_id", F.pmod("hour", F.lit(24))).orderBy("hour")
    around = [same_hour.rangeBetween(-24 * days, 24 * days) for days in _DAYS]

    def total(name):
        return sum(F.coalesce(F.sum(name).over(frame), F.lit(0.0)) for frame in around)

    seen = F.when(F.col("t").isNotNull(), point)
    near = every.select(
        "location_id", "hour", "line", total("w").alias("w"), total("wt").alias("wt"),
        F.last(seen, ignorenulls=True).over(same_hour.rowsBetween(Window.unboundedPreceding, -1)).alias("a"),
        F.first(seen, ignorenulls=True).over(same_hour.rowsBetween(1, Window.unboundedFollowing)).alias("b"),
    ).filter(F.col("line").isNotNull())
    part = (F.col("hour") - F.col("a.hour")) / (F.col("b.hour") - F.col("a.hour"))
    between = F.col("a.t") * (1 - part) + F.col("b.t") * part
    found = F.coalesce(F.when(F.col("w") > 0, F.col("wt") / F.col("w")), between, "a.t", "b.t", "line")
    # Sums of extreme readings may overflow; the line between two readings cannot.
    return near.select("location_id", "hour", F.when(F.abs(found) <= _FINITE, found).otherwise(F.col("line")).alias("estimate"))


def fill_missing_hours(fact: DataFrame) -> DataFrame:
    """``location_id, observed_at, estimated_temperature_c`` of every whole hour without a
    finite reading between a station's first and last reading."""
    return _with_estimates(readings(fact)).select(
        "location_id", F.timestamp_micros(F.col("hour") * HOUR_US).alias("observed_at"),
        F.col("estimate").alias("estimated_temperature_c"))


def withheld_error(fact: DataFrame, fold: int = 0) -> DataFrame:
    """How well withheld readings are estimated: a tenth of all station days, drawn by a hash.

    One row: ``hours`` estimated, ``rmse`` of the estimates, and ``mean_rmse`` of
    answering with the mean of the station's other readings."""
    known = readings(fact)
    out = F.pmod(F.xxhash64("location_id", F.expr("hour div 24")), F.lit(10)) == fold
    rest = known.filter(~out)
    means = rest.groupBy("location_id").agg(F.avg("t").alias("mean"))
    judged = known.filter(out).join(_with_estimates(rest), ["location_id", "hour"]).join(means, "location_id")
    return judged.agg(
        F.count(F.lit(1)).alias("hours"),
        F.sqrt(F.avg(F.pow(F.col("estimate") - F.col("t"), 2))).alias("rmse"),
        F.sqrt(F.avg(F.pow(F.col("mean") - F.col("t"), 2))).alias("mean_rmse"),
    )
