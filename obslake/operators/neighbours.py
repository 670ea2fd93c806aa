"""Stations compared with the stations nearest to them.

A sensor that drifts slowly passes every check on its own series.  Beside its
neighbours it stands out: the difference of their monthly means moves.

The nearest stations are found without pairing all of them.  Positions on the unit
sphere fall into nested grids of cubes.  The finest cube that holds a station and k
others bounds how far its neighbours can be, and the cubes around it, one grid up, hold
everything within that distance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
# The coarsest grid is one cube around the sphere; sides halve down to about 25 m.
_FINEST = 20
_FINITE = 1.7976931348623157e308


def _cell(level) -> list:
    """The cube of ``x, y, z`` in the grid of the given level."""
    return [F.floor((F.col(axis) + 1) * F.pow(F.lit(2.0), level - 2)).alias(f"c{axis}") for axis in "xyz"]


def distance_km(lat_a, lon_a, lat_b, lon_b):
    """Column: great-circle distance, exact for near and for opposite points alike."""
    def squared(wave):
        return F.pow(wave, 2)

    a, b, turn = F.radians(lat_a), F.radians(lat_b), F.radians(lon_b - lon_a) / 2
    width = F.cos(a) * F.cos(b)
    near = squared(F.sin((b - a) / 2)) + width * squared(F.sin(turn))
    far = squared(F.sin((b + a) / 2)) + width * squared(F.cos(turn))
    return 2 * EARTH_RADIUS_KM * F.atan2(F.sqrt(near), F.sqrt(far))


def nearest_stations(stations: DataFrame, k: int = 5) -> DataFrame:
    """``location_id, neighbour_id, distance_km`` of each station's ``k`` nearest others.

    Ties go to the smaller id.  Stations without a position on the globe take no part; an id
    that occurs twice keeps its smallest position."""
    placed = (
        stations.filter(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))
        .groupBy("location_id").agg(F.min(F.struct("latitude", "longitude")).alias("at"))
        .select("location_id", "at.*")
    )
    lat, lon = F.radians("latitude"), F.radians("longitude")
    points = placed.withColumns({
        "x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)})
    # Of stations at one position, only the k + 1 smallest ids can be anyone's neighbours.
    same_place = Window.partitionBy("latitude", "longitude").orderBy("location_id")
    levels = F.explode(F.sequence(F.lit(0), F.lit(_FINEST))).alias("level")
    cubes = (
        points.withColumn("nth", F.row_number().over(same_place)).filter(F.col("nth") <= k + 1)
        .select("*", levels).select("*", *_cell(F.col("level")))
    )
    cube = ["level", "cx", "cy", "cz"]

    place = ["latitude", "longitude"]
    full = cubes.groupBy(*cube).agg(F.count(F.lit(1)).alias("held")).filter(F.col("held") > k)
    finest = cubes.join(full, cube).groupBy(*place).agg(F.max("level").alias("finest"))
    around = F.array(*[F.lit(step).cast("long") for step in (-1, 0, 1)])
    asking = points.join(finest, place, "left").withColumn(
        "level", F.greatest(F.coalesce("finest", F.lit(0)) - 1, F.lit(0))
    ).select("location_id", "latitude", "longitude", "level", *_cell(F.col("level")))
    for axis in ("cx", "cy", "cz"):
        asking = asking.withColumn("step", F.explode(around)).withColumn(axis, F.col(axis) + F.col("step"))

    others = cubes.select(
        *cube, F.col("location_id").alias("neighbour_id"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
    by_distance = Window.partitionBy("location_id").orderBy("distance_km", "neighbour_id")
    return (
        asking.join(others, cube).filter(F.col("location_id") != F.col("neighbour_id"))
        .select("location_id", "neighbour_id",
                distance_km(F.col("latitude"), F.col("longitude"), F.col("lat"), F.col("lon")).alias("distance_km"))
        .withColumn("nth", F.row_number().over(by_distance)).filter(F.col("nth") <= k).drop("nth")
    )


def neighbour_comparison(stations: DataFrame, fact: DataFrame, k: int = 5) -> DataFrame:
    """Monthly mean temperature of each station and of each neighbour over the hours both have.

    ``fact`` holds one row per station hour.  Only ids, hours and temperatures are shuffled,
    keyed by station and hour, so no station's series has to fit one task."""
    readings = fact.filter(F.col("observed_at").isNotNull() & (F.abs("temperature_c") <= _FINITE)).select(
        "location_id", "observed_at", F.col("temperature_c").alias("own"))
    beside = readings.select(F.col("location_id").alias("neighbour_id"), "observed_at", F.col("own").alias("other"))
    return (
        readings.join(nearest_stations(stations, k), "location_id")
        .join(beside, ["neighbour_id", "observed_at"])
        .groupBy("location_id", "neighbour_id", F.year("observed_at").alias("year"),
                 F.month("observed_at").alias("month"), "distance_km")
        .agg(F.count(F.lit(1)).alias("common_hours"), F.avg("own").alias("avg_temperature_c"),
             F.avg("other").alias("neighbour_avg_temperature_c"))
    )
