"""Reports over the landing log and the bucket state.

They read the narrow columns of the log (key, times, ids, body length) and
parse bodies only where a report needs the fetch time.  Per-key questions
are answered with grouped aggregates of structs, which Spark pre-aggregates
on the map side; a key written very often therefore never piles up in one
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from obslake.functions.json_rules import inspect_json
from obslake.functions.values import as_instant
from obslake.operators.quality import invalid_condition
from obslake.operators.series import KEY, READINGS, observations_with_lineage
from obslake.session import shared_dir
from obslake.sources.landing import LOG_COLUMNS, bucket_state, key_contract, only_raw

_FETCH_SCHEMA = T.StructType(
    [T.StructField("_ingestion", T.StructType([T.StructField("fetched_at", T.StringType())]))]
)


def station_of_key(key) -> F.Column:
    """Text between the first ``location_id=`` and the next ``/`` (or end);
    NULL when the key has none."""
    marker = "location_id="
    at = F.instr(key, marker)
    rest = F.substring(key, at + len(marker), F.length(key))
    return F.when(at > 0, F.substring_index(rest, "/", 1))


def hot_keys(log: DataFrame, k: int = 5) -> DataFrame:
    """The k stations with the most writes, with their share of all writes."""
    total = log.agg(F.count(F.lit(1))).scalar()
    counts = log.groupBy(station_of_key(F.col("object_key")).alias("station")).agg(
        F.count(F.lit(1)).alias("writes")
    )
    return (
        counts.orderBy(F.col("writes").desc(), F.col("station").asc_nulls_last())
        .limit(k)
        .select("station", "writes", (F.col("writes") / total).alias("share"))
    )


def raw_audit(writes: DataFrame) -> DataFrame:
    """Verdict per write: the key rule, then the strict JSON rule.

    Applied to the current object of every key it is the bucket audit.  Only
    bodies whose key passes the key rule are judged.  Keeps ``landing_id``.
    """
    key_ok = key_contract(F.col("object_key"))
    checked = writes.select("landing_id", "object_key", "body").withColumn(
        "valid", F.when(key_ok, inspect_json(F.when(key_ok, F.col("body")))["valid"])
    )
    reason = F.when(~key_ok, F.lit("key")).when(~F.col("valid"), F.lit("json"))
    return checked.select(
        "landing_id", "object_key", reason.isNull().alias("accepted"), reason.alias("reason")
    )


def object_inventory(state: DataFrame) -> DataFrame:
    """Objects, bytes and writes per top-level prefix and file suffix."""
    key = F.col("object_key")
    slash = F.instr(key, "/")
    prefix = F.when(slash > 0, F.substring(key, 1, slash)).otherwise(key)
    last = F.substring_index(key, "/", -1)
    suffix = F.when(F.instr(last, ".") > 0, F.lower(F.substring_index(last, ".", -1))).otherwise(
        F.lit("")
    )
    return state.groupBy(prefix.alias("prefix"), suffix.alias("suffix")).agg(
        F.count(F.lit(1)).alias("objects"),
        F.sum("size_bytes").cast("long").alias("bytes"),
        F.sum("writes").cast("long").alias("writes"),
    )


def landing_volume_daily(log: DataFrame) -> DataFrame:
    """Writes, distinct keys, bytes and rewrites per UTC landing day.

    A rewrite is any write except the first of its key.  Each key's first
    write falls on exactly one day, so rewrites per day are the day's writes
    minus the keys first written that day: grouped aggregates only, each
    reduced map-side, with no window over a possibly hot key.
    """
    narrow = log.select(
        "object_key",
        "landed_at",
        "landing_id",
        F.coalesce(F.octet_length("body"), F.lit(0)).alias("size"),
    )
    per_day = (
        narrow.groupBy(F.to_date("landed_at").alias("day"), "object_key")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("size"))
        .groupBy("day")
        .agg(
            F.sum("n").alias("writes"),
            F.count(F.lit(1)).alias("keys"),
            F.sum("size").cast("long").alias("bytes"),
        )
    )
    firsts = (
        narrow.groupBy("object_key")
        .agg(F.min(F.struct("landed_at", "landing_id")).alias("f"))
        .groupBy(F.to_date("f.landed_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("first_writes"))
    )
    return (
        per_day.join(firsts, "day", "left")
        .select(
            "day",
            "writes",
            "keys",
            "bytes",
            (F.col("writes") - F.coalesce(F.col("first_writes"), F.lit(0))).alias("rewrites"),
        )
    )


def fetch_times(log: DataFrame) -> DataFrame:
    """Each write with the fetch time of its envelope.

    ``fetched_at`` is NULL unless the body passes the JSON rule as an object
    whose ``_ingestion.fetched_at`` is ISO 8601 with an offset or Z."""
    chk = inspect_json("body")
    parsed = F.from_json("body", _FETCH_SCHEMA)
    fetched = F.when(chk["is_object"], as_instant(parsed["_ingestion"]["fetched_at"]))
    return log.select("landing_id", "object_key", "landed_at", fetched.alias("fetched_at"))


def late_landings(log: DataFrame, hours: float = 24) -> DataFrame:
    """Writes that landed more than ``hours`` after their fetch.

    The lag is read first, so only the bodies of late writes are judged."""
    fetched = as_instant(F.from_json("body", _FETCH_SCHEMA)["_ingestion"]["fetched_at"])
    lag = (F.unix_micros("landed_at") - F.unix_micros("fetched_at")) / F.lit(3_600_000_000.0)
    return (
        log.select("landing_id", "object_key", "landed_at", "body", fetched.alias("fetched_at"))
        .withColumn("lag_hours", lag)
        .filter(F.col("lag_hours") > hours)
        .filter(inspect_json("body")["is_object"])
        .select("landing_id", "object_key", "fetched_at", "landed_at", "lag_hours")
    )


def older_write_wins(log: DataFrame) -> DataFrame:
    """Keys whose current object carries an older fetch than a replaced write."""
    per_key = (
        fetch_times(log)
        .groupBy("object_key")
        .agg(
            F.max(F.struct("landed_at", "landing_id", "fetched_at")).alias("cur"),
            F.max(F.struct("fetched_at", "landing_id")).alias("new"),
        )
    )
    cur_f = F.col("cur.fetched_at")
    new_f = F.col("new.fetched_at")
    lost = (cur_f < new_f) | (cur_f.isNull() & new_f.isNotNull())
    return per_key.filter(lost).select(
        "object_key",
        F.col("cur.landing_id").alias("current_landing_id"),
        cur_f.alias("current_fetched_at"),
        F.col("new.landing_id").alias("newest_landing_id"),
        new_f.alias("newest_fetched_at"),
    )


def inverted_writes(log: DataFrame) -> DataFrame:
    """RAW writes that carry an older fetch than an earlier write of their key.

    ``newer_landing_id`` is the earlier write with the greatest fetch time (ties:
    the last landed).  The greatest fetch so far is taken within each landing day
    and over the days before it, so a key that is written very often is spread
    over its days."""
    writes = (
        fetch_times(only_raw(log))
        .filter(F.col("fetched_at").isNotNull())
        .withColumn("day", F.to_date("landed_at"))
        .withColumn("w", F.struct("fetched_at", "landed_at", "landing_id"))
    )
    days = writes.groupBy("object_key", "day").agg(F.max("w").alias("w"))
    before = (Window.unboundedPreceding, -1)
    by_day = Window.partitionBy("object_key").orderBy("day").rowsBetween(*before)
    in_day = Window.partitionBy("object_key", "day").orderBy("landed_at", "landing_id").rowsBetween(*before)
    earlier_days = days.select("object_key", "day", F.max("w").over(by_day).alias("earlier"))
    newest = writes.withColumn("today", F.max("w").over(in_day)).join(earlier_days, ["object_key", "day"])
    return (
        newest.withColumn("newer", F.greatest("today", "earlier"))
        .filter(F.col("newer.fetched_at") > F.col("fetched_at"))
        .select("object_key", "landing_id", "fetched_at",
                F.col("newer.landing_id").alias("newer_landing_id"),
                F.col("newer.fetched_at").alias("newer_fetched_at"))
    )


def fetch_order_inversions(log: DataFrame) -> DataFrame:
    """Inverted writes with ``reverted_hours``: the station hours of the newer
    write that the inverted one lacks or gives other readings.  Only the bodies
    of these pairs are unpacked."""
    shared_dir(log.sparkSession)
    pairs = inverted_writes(log).checkpoint()
    ids = pairs.select(F.explode(F.array("landing_id", "newer_landing_id")).alias("landing_id")).distinct()
    rows = observations_with_lineage(only_raw(log.select(*LOG_COLUMNS)).join(ids, "landing_id", "left_semi"))
    # Adding zero turns -0.0 into 0.0, which are equal but would count as two set elements.
    readings = F.struct(*[(F.col(c) + F.lit(0)).alias(c) for c in READINGS])
    hours = (
        rows.filter(F.col("observed_at").isNotNull())
        .groupBy("landing_id", *KEY)
        .agg(F.sort_array(F.collect_set(readings)).alias("readings"))
        .checkpoint()
    )
    newer = hours.toDF("newer_landing_id", *KEY, "newer_readings")
    older = hours.toDF("landing_id", "old_location", "old_hour", "old_readings")
    mine = pairs.select("landing_id", "newer_landing_id").join(newer, "newer_landing_id")
    same_hour = (
        (mine["landing_id"] == older["landing_id"])
        & mine["location_id"].eqNullSafe(older["old_location"])
        & (mine["observed_at"] == older["old_hour"])
    )
    reverted = (
        mine.join(older, same_hour, "left")
        .groupBy(mine["landing_id"])
        .agg(F.count_if(~F.col("newer_readings").eqNullSafe(F.col("old_readings"))).alias("reverted_hours"))
    )
    return pairs.join(reverted, "landing_id", "left").select(
        *pairs.columns, F.coalesce("reverted_hours", F.lit(0)).alias("reverted_hours")
    )


def superseded_documents(rows: DataFrame, state: DataFrame) -> DataFrame:
    """RAW objects whose every hour has a newer valid reading in another object.

    ``rows`` are the typed rows with lineage, ``state`` the current objects.  All
    rows of an object share its fetch time, so a newer reading is always
    another object's.  The rows are kept once per object and hour, so documents
    are read a single time."""
    shared_dir(rows.sparkSession)
    per_object = rows.groupBy(*KEY, "object_key", "ingested_at").agg(
        F.max(~invalid_condition()).alias("valid")
    ).checkpoint()
    newest = per_object.filter("valid").groupBy(*KEY).agg(F.max("ingested_at").alias("newest"))
    covered = F.col("newest").isNotNull() & (
        F.col("ingested_at").isNull() | (F.col("newest") > F.col("ingested_at"))
    )
    return (
        per_object.join(newest, list(KEY), "left")
        .groupBy("object_key")
        .agg(F.min(covered).alias("superseded"), F.count(F.lit(1)).alias("hours"))
        .filter("superseded")
        .join(state, "object_key")
        .select("object_key", "hours", "size_bytes")
    )


def current_objects(log: DataFrame) -> DataFrame:
    return bucket_state(log)


# Reference SQL (DuckDB dialect) over the tables as views, used by the tests
# to check the operators above.

CURRENT_OBJECTS_SQL = """
WITH ranked AS (
  SELECT object_key, landing_id, landed_at,
         strlen(coalesce(body, ''))::BIGINT AS size_bytes,
         row_number() OVER (PARTITION BY object_key ORDER BY landed_at DESC, landing_id DESC) AS rn,
         count(*) OVER (PARTITION BY object_key) AS writes
  FROM raw_landings)
SELECT object_key, landing_id, landed_at, writes, size_bytes FROM ranked WHERE rn = 1
"""

HOT_KEYS_SQL = """
WITH s AS (
  SELECT CASE WHEN position('location_id=' IN object_key) > 0
              THEN split_part(substr(object_key, position('location_id=' IN object_key) + 12), '/', 1)
         END AS station
  FROM raw_landings)
SELECT station, count(*) AS writes,
       count(*) / (SELECT count(*) FROM raw_landings)::DOUBLE AS share
FROM s GROUP BY station ORDER BY writes DESC, station ASC NULLS LAST LIMIT 5
"""

LANDING_VOLUME_DAILY_SQL = """
WITH w AS (
  SELECT object_key, strlen(coalesce(body, '')) AS size,
         CAST(timezone('UTC', landed_at) AS DATE) AS day,
         row_number() OVER (PARTITION BY object_key ORDER BY landed_at, landing_id) AS k
  FROM raw_landings)
SELECT day, count(*) AS writes, count(DISTINCT object_key) AS keys, sum(size)::BIGINT AS bytes,
       count(*) FILTER (WHERE k > 1) AS rewrites
FROM w GROUP BY day
"""

OBJECT_INVENTORY_SQL = """
WITH ranked AS (
  SELECT object_key, strlen(coalesce(body, ''))::BIGINT AS size_bytes,
         row_number() OVER (PARTITION BY object_key ORDER BY landed_at DESC, landing_id DESC) AS rn,
         count(*) OVER (PARTITION BY object_key) AS writes
  FROM raw_landings),
p AS (
  SELECT CASE WHEN position('/' IN object_key) > 0
              THEN substr(object_key, 1, position('/' IN object_key)) ELSE object_key END AS prefix,
         string_split(object_key, '/')[-1] AS last, size_bytes, writes
  FROM ranked WHERE rn = 1)
SELECT prefix,
       CASE WHEN position('.' IN last) > 0 THEN lower(string_split(last, '.')[-1]) ELSE '' END AS suffix,
       count(*) AS objects, sum(size_bytes)::BIGINT AS bytes, sum(writes)::BIGINT AS writes
FROM p GROUP BY ALL
"""
