"""Unpack RAW documents into typed hourly rows and keep the newest per key.

A RAW document is one JSON object: an ``_ingestion`` envelope (station,
source, period and fetch time) and the source's reply, whose ``hourly`` member
holds six parallel arrays, one element per hour.  Unpacking zips the arrays by
position (shorter arrays pad with NULL), reads every element as text and casts
it with the ``try_`` family so that a bad element becomes NULL instead of
failing the job.  Everything after the JSON verdict runs on the JVM:
``from_json`` with a declared schema, ``arrays_zip`` + ``inline`` and casts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from obslake.functions.json_rules import HOURLY_FIELDS, RAGGED, inspect_json
from obslake.functions.values import (
    as_double,
    as_hour,
    as_instant,
    json_text,
    temperature_band,
)

ENVELOPE_FIELDS = (
    "location_id",
    "city",
    "state",
    "latitude",
    "longitude",
    "source",
    "start_date",
    "end_date",
    "fetched_at",
)

NUMERIC_FIELDS = HOURLY_FIELDS[1:]

# Every value declared as text: the exact reading of a document.
RAW_SCHEMA = T.StructType(
    [
        T.StructField(
            "_ingestion",
            T.StructType([T.StructField(n, T.StringType()) for n in ENVELOPE_FIELDS]),
        ),
        T.StructField(
            "hourly",
            T.StructType([T.StructField(n, T.ArrayType(T.StringType())) for n in HOURLY_FIELDS]),
        ),
    ]
)

# The fast reading: numeric arrays declared as doubles, parsed natively.  One
# element that is not a number (say the text "21,5") turns its whole array
# NULL, and such documents are read again with RAW_SCHEMA.
TYPED_SCHEMA = T.StructType(
    [
        RAW_SCHEMA["_ingestion"],
        T.StructField(
            "hourly",
            T.StructType(
                [T.StructField("time", T.ArrayType(T.StringType()))]
                + [T.StructField(n, T.ArrayType(T.DoubleType())) for n in NUMERIC_FIELDS]
            ),
        ),
    ]
)

KEY = ("location_id", "observed_at")

OBSERVATION_COLUMNS = (
    "location_id",
    "city",
    "state",
    "latitude",
    "longitude",
    "observed_at",
    "temperature_c",
    "humidity_pct",
    "precipitation_mm",
    "weather_code",
    "wind_speed_kmh",
    "ingested_at",
    "temperature_band",
)

# The measured values of one station hour.
READINGS = ("temperature_c", "humidity_pct", "precipitation_mm", "weather_code", "wind_speed_kmh")

CALENDAR = ("year", "month", "day")
FACT_COLUMNS = OBSERVATION_COLUMNS + CALENDAR
DESCRIPTIVE = ("city", "state", "latitude", "longitude")
PUBLISHED_FACT_COLUMNS = tuple(c for c in FACT_COLUMNS if c not in DESCRIPTIVE)
DIMENSION_COLUMNS = ("location_id",) + DESCRIPTIVE


def inspected(objects: DataFrame) -> DataFrame:
    """Add the JSON inspection struct ``chk`` to a frame with a ``body``."""
    return objects.withColumn("chk", inspect_json("body"))


def yields_rows(chk: str = "chk") -> F.Column:
    """Documents that unpack into rows: sound, or merely ragged."""
    problem = F.col(f"{chk}.problem")
    return problem.isNull() | (problem == F.lit(RAGGED))


def read_document(body) -> F.Column:
    """Struct column ``doc``: the envelope as text and the hourly arrays,
    ``time`` as text and the five measures as doubles.

    Numbers are parsed natively by the typed reading; a document whose typed
    arrays came back incomplete is read as text and its elements cast one by
    one, which gives the same values for numbers and NULL for anything else.
    """
    typed = F.from_json(body, TYPED_SCHEMA)
    complete = F.lit(True)
    for n in HOURLY_FIELDS:
        complete = complete & typed["hourly"][n].isNotNull()
    text = F.from_json(body, RAW_SCHEMA)
    from_text = F.struct(
        text["_ingestion"].alias("_ingestion"),
        F.struct(
            text["hourly"]["time"].alias("time"),
            *[F.transform(text["hourly"][n], as_double).alias(n) for n in NUMERIC_FIELDS],
        ).alias("hourly"),
    )
    return F.when(complete, typed).otherwise(from_text)


def parse_documents(objects: DataFrame) -> DataFrame:
    """RAW objects that yield rows, with the parsed document ``doc``.

    Input columns: ``object_key, landing_id, landed_at, body``.
    """
    return (
        inspected(objects)
        .filter(yields_rows())
        .select("object_key", "landing_id", "landed_at", read_document(F.col("body")).alias("doc"))
    )


def explode_series(docs: DataFrame) -> DataFrame:
    """One row per array position with the envelope carried along.

    The six arrays are zipped by position; ``pos`` is the 0-based position.
    """
    zipped = F.arrays_zip(*[F.col(f"doc.hourly.{n}").alias(n) for n in HOURLY_FIELDS])
    positions = F.transform(zipped, lambda e, i: F.struct(i.alias("pos"), e.alias("e")))
    return docs.select(
        "object_key",
        "landing_id",
        "landed_at",
        F.col("doc._ingestion").alias("env"),
        F.inline(positions),
    )


def series_positions(objects: DataFrame) -> DataFrame:
    """Every array position of every RAW document, before typing.

    ``object_key, landing_id, pos`` (0-based) and the six hourly elements as
    text, exactly as the document carries them (a short array gives NULL),
    so a reader can see what unpacking works from."""
    docs = (
        inspected(objects)
        .filter(yields_rows())
        .select("object_key", "landing_id", F.from_json("body", RAW_SCHEMA).alias("doc"))
    )
    zipped = F.arrays_zip(*[F.col(f"doc.hourly.{n}").alias(n) for n in HOURLY_FIELDS])
    positions = F.transform(zipped, lambda e, i: F.struct(i.alias("pos"), e.alias("e")))
    return docs.select("object_key", "landing_id", F.inline(positions)).select(
        "object_key", "landing_id", "pos",
        *[json_text(F.col(f"e.{n}")).alias(n) for n in HOURLY_FIELDS],
    )


def typed_rows(exploded: DataFrame) -> DataFrame:
    """Cast exploded text to the observation columns, plus lineage."""
    e = F.col("e")
    return exploded.select(
        F.col("env.location_id").alias("location_id"),
        F.col("env.city").alias("city"),
        F.col("env.state").alias("state"),
        as_double(F.col("env.latitude")).alias("latitude"),
        as_double(F.col("env.longitude")).alias("longitude"),
        as_hour(e["time"]).alias("observed_at"),
        e["temperature_2m"].alias("temperature_c"),
        e["relative_humidity_2m"].try_cast("int").alias("humidity_pct"),
        e["precipitation"].alias("precipitation_mm"),
        e["weather_code"].try_cast("int").alias("weather_code"),
        e["wind_speed_10m"].alias("wind_speed_kmh"),
        as_instant(F.col("env.fetched_at")).alias("ingested_at"),
        "object_key",
        "landing_id",
        "landed_at",
        "pos",
    ).withColumn("temperature_band", temperature_band(F.col("temperature_c")))


def observations_with_lineage(objects: DataFrame) -> DataFrame:
    """Typed observation rows of RAW objects, with lineage columns."""
    return typed_rows(explode_series(parse_documents(objects)))


def with_calendar(df: DataFrame) -> DataFrame:
    """Add ``year``, ``month`` and ``day`` of ``observed_at`` (UTC)."""
    return (
        df.withColumn("year", F.year("observed_at"))
        .withColumn("month", F.month("observed_at"))
        .withColumn("day", F.dayofmonth("observed_at"))
    )


def newest_first() -> list[F.Column]:
    """Ordering of competing rows for one key, best first.

    Greatest ``ingested_at`` (NULL lowest), then the write that landed last,
    then the greatest landing id, then the last array position, so that the
    same row wins on every run over the same input.
    """
    return [
        F.col("ingested_at").desc_nulls_last(),
        F.col("landed_at").desc_nulls_last(),
        F.col("landing_id").desc_nulls_last(),
        F.col("pos").desc_nulls_last(),
    ]


def latest_per_key(rows: DataFrame, keys=KEY, order=None, keep=()) -> DataFrame:
    """Keep the best row per key (NULL keys form their own group).

    ``row_number() == 1`` lets Spark insert a partial window group limit
    before the shuffle, so a key repeated many times is cut down map-side.
    Returns the FACT columns (observations plus calendar parts) and any
    columns named in ``keep``.
    """
    order = order or newest_first()
    window = Window.partitionBy(*keys).orderBy(*order)
    best = rows.withColumn("__rn", F.row_number().over(window)).filter(F.col("__rn") == 1)
    return with_calendar(best.drop("__rn")).select(*FACT_COLUMNS, *keep)
