"""Table maintenance: compaction, catalog registration and scan footprints.

``compact_files`` rewrites a partitioned table into a new location with at
most ``f`` files per partition.  Rows are spread over ``f`` buckets per
partition by a hash of the row key and repartitioned on (partition columns,
bucket), so every (partition, bucket) pair is written by exactly one task.

``register_tables`` declares the published fact and dimension as external
Parquet tables and registers the partition directories found on storage.

``scan_footprint`` reports, per partition that a filter keeps, the files and
bytes a query reads, against the whole table: the saving that partition
pruning buys and whether a scan budget is exceeded.  It lists files with their
sizes and opens none of them.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from obslake.plans.publish import DIMENSION_DIR, FACT_DIR, PARTITION_COLUMNS

# Default scan budget: 100 MiB per query.
DEFAULT_SCAN_BUDGET = 100 * 1024 * 1024

FACT_DDL = (
    "location_id string, observed_at timestamp, temperature_c double, humidity_pct int, "
    "precipitation_mm double, weather_code int, wind_speed_kmh double, ingested_at timestamp, "
    "temperature_band string, year int, month int, day int"
)
DIMENSION_DDL = (
    "location_id string, city string, state string, latitude double, longitude double"
)


def _normal(path: str) -> str:
    p = path
    for prefix in ("file://", "file:"):
        if p.startswith(prefix):
            p = p[len(prefix):]
    return os.path.normpath(p) if "://" not in p else p.rstrip("/")


def compact_files(
    spark: SparkSession, source: str, target: str, files: int = 1,
    partition_by=PARTITION_COLUMNS, key=("location_id", "observed_at"),
) -> DataFrame:
    """Rewrite ``source`` into ``target`` with at most ``files`` files per
    partition; returns the rows read back from ``target``.

    Refuses to write to the source or inside it."""
    if files < 1:
        raise ValueError("files must be at least 1")
    src, dst = _normal(source), _normal(target)
    if dst == src or dst.startswith(src.rstrip("/") + "/") or src.startswith(dst + "/"):
        raise ValueError("compaction target must be a new location outside the source")
    table = spark.read.parquet(source)
    columns = table.columns
    bucket = F.pmod(F.xxhash64(*key), F.lit(files))
    n_parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))
    (
        table.withColumn("__bucket", bucket)
        .repartition(n_parts, *partition_by, "__bucket")
        .drop("__bucket")
        .sortWithinPartitions(*partition_by, *key)
        .write.mode("errorifexists")
        .partitionBy(*partition_by)
        .parquet(target)
    )
    return spark.read.parquet(target).select(*columns)


def create_tables(spark: SparkSession, root: str, database: str = "weather_lake") -> None:
    """Declare the fact and the dimension over ``root`` where they are absent.

    A fact that is declared now has the partitions that lie there already."""
    base = root.rstrip("/")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    declared = spark.catalog.tableExists(f"`{database}`.`{FACT_DIR}`")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS `{database}`.`{FACT_DIR}` ({FACT_DDL}) USING parquet "
        f"PARTITIONED BY (year, month, day) LOCATION '{base}/{FACT_DIR}'"
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS `{database}`.`{DIMENSION_DIR}` ({DIMENSION_DDL}) "
        f"USING parquet LOCATION '{base}/{DIMENSION_DIR}'"
    )
    if not declared:
        spark.sql(f"MSCK REPAIR TABLE `{database}`.`{FACT_DIR}`")


def register_tables(spark: SparkSession, root: str, database: str = "weather_lake") -> DataFrame:
    """Declare fact and dimension over ``root`` and register fact partitions.

    Idempotent: the database and tables are created only if absent, and
    recovering partitions again finds nothing new."""
    create_tables(spark, root, database)
    spark.sql(f"MSCK REPAIR TABLE `{database}`.`{FACT_DIR}`")
    return catalog_counts(spark, database)


def catalog_counts(spark: SparkSession, database: str) -> DataFrame:
    """Rows through the catalog and registered partitions, per table."""
    fact = spark.table(f"`{database}`.`{FACT_DIR}`")
    dim = spark.table(f"`{database}`.`{DIMENSION_DIR}`")
    fact_row = fact.agg(
        F.lit(FACT_DIR).alias("table_name"),
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct(F.struct(*PARTITION_COLUMNS)).alias("partitions"),
    )
    dim_row = dim.agg(
        F.lit(DIMENSION_DIR).alias("table_name"),
        F.count(F.lit(1)).alias("row_count"),
        F.lit(0).cast("long").alias("partitions"),
    )
    return fact_row.unionByName(dim_row)


def add_partition(spark: SparkSession, database: str, year: int, month: int, day: int) -> None:
    spark.sql(
        f"ALTER TABLE `{database}`.`{FACT_DIR}` ADD IF NOT EXISTS "
        f"PARTITION (year={int(year)}, month={int(month)}, day={int(day)})"
    )


def drop_partition(spark: SparkSession, database: str, year: int, month: int, day: int) -> None:
    """Forget one day in the catalog; the files of the external table stay."""
    spark.sql(
        f"ALTER TABLE `{database}`.`{FACT_DIR}` DROP IF EXISTS "
        f"PARTITION (year={int(year)}, month={int(month)}, day={int(day)})"
    )


def scan_footprint(
    spark: SparkSession, path: str, condition: Column,
    budget_bytes: int = DEFAULT_SCAN_BUDGET, partition_by=PARTITION_COLUMNS,
) -> DataFrame:
    """Files and bytes read per partition kept by ``condition`` on the partition columns.

    Columns: the partition columns, ``files``, ``bytes``, then the query's
    totals ``scan_files`` and ``scan_bytes``, the table's ``table_files``
    and ``table_bytes``, ``saving`` (share of table bytes pruning avoids)
    and ``over_budget``.  Sizes are those of whole files, an upper bound of
    the bytes read."""
    files = spark.read.format("binaryFile").load(path).select(
        *partition_by, "length", F.coalesce(condition, F.lit(False)).alias("kept"))
    total = files.agg(F.struct(
        F.count_if("kept").alias("scan_files"),
        F.coalesce(F.sum(F.when(F.col("kept"), F.col("length"))), F.lit(0)).alias("scan_bytes"),
        F.count(F.lit(1)).alias("table_files"),
        F.sum("length").alias("table_bytes"),
    )).scalar()
    return (
        files.where("kept")
        .groupBy(*partition_by)
        .agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes"))
        .withColumn("total", total)
        .select(
            *partition_by,
            "files",
            "bytes",
            "total.*",
            (1 - F.col("total.scan_bytes") / F.col("total.table_bytes")).alias("saving"),
            (F.col("total.scan_bytes") > budget_bytes).alias("over_budget"),
        )
    )
