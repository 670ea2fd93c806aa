"""Works off all queued runs after an outage.

1. Request every station's data for every queued period, through the given transport.
2. Land the successful replies at their RAW keys; a failed request stops no other.
3. Publish the lake from the bucket as it then is, bad data set aside, and register it.
4. Record each run's new state in ``<root>/run_states``.

A second run sends only the requests that have failed, and leaves the same lake.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obslake.operators.runs import request_plan
from obslake.plans.daily import writes_after_landing
from obslake.plans.fetch import Transport, fetch
from obslake.plans.ingest import land_documents, with_documents
from obslake.plans.maintenance import FACT_DDL, register_tables
from obslake.plans.publish import fact_path
from obslake.plans.quarantine import rebuild_with_quarantine
from obslake.session import ensure_utc


def catch_up(
    spark: SparkSession, locations: DataFrame, runs: DataFrame, log: DataFrame, transport: Transport, root: str,
    database: str = "weather_lake", at_once: int = 8, wait: Callable[[float], None] = time.sleep,
) -> DataFrame:
    """Run the catch-up into the lake at ``root``; one row per queued period.

    Columns: ``start_date, end_date``; ``requests``, ``landed`` and ``failed``, which
    add up; ``state``, ``success`` if none failed; ``fact_rows``, the published rows
    on the period's days."""
    ensure_utc(spark)
    base = root.rstrip("/")
    queued = runs.where(F.col("state") == "queued")
    fetched = f"{base}/fetches/{uuid.uuid4().hex}"
    fetch(request_plan(locations, queued), transport, f"{base}/replies", at_once, wait).write.parquet(fetched)
    outcomes = spark.read.parquet(fetched)
    land_documents(with_documents(outcomes.where("landed"), locations), base)

    rebuild_with_quarantine(spark, writes_after_landing(spark, log, base), base, f"{base}/quarantine", f"{base}/quality")
    register_tables(spark, base, database)

    periods = outcomes.groupBy("start_date", "end_date").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if("landed").alias("landed"), F.count_if(~F.col("landed")).alias("failed"),
    ).withColumn("state", F.when(F.col("failed") == 0, "success").otherwise("failed"))
    queued.select("run_id", "start_date", "end_date").join(periods, ["start_date", "end_date"]).select(
        "run_id", "start_date", "end_date", "state").write.mode("overwrite").parquet(f"{base}/run_states")
    per_day = spark.read.schema(FACT_DDL).parquet(fact_path(base)).groupBy(F.make_date("year", "month", "day").alias("date")).count()
    within = per_day["date"].between(periods["start_date"], periods["end_date"])
    return periods.join(per_day, within, "left").groupBy(*periods.columns).agg(F.coalesce(F.sum("count"), F.lit(0)).alias("fact_rows"))
