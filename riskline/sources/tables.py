"""The risk tables: declaration, partitioned writes, partition drops and the archive layout.

The scored and alerts tables are partitioned by the UTC event date and the
profile table by profile date, so every job that replaces or expires data does
it a whole day at a time.  Below a day, the scored and alerts tables have one
partition for each writer: a batch run or a stream's micro-batch.  So a stream
adds to days that hold rows already, and a replayed micro-batch replaces only
what it wrote itself.  Inside a partition, rows are sorted on the columns the
readers filter on (band, country, user), which keeps Parquet min/max
statistics selective.  The archive is a plain folder of zero-padded
``year=/month=/day=`` directories.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.functions.timeutil import utc_date
from riskline.schemas import ARCHIVE_PARTITIONS, ARCHIVE_SCHEMA, PROFILE_SCHEMA, SCORED_COLUMNS, SCORED_SCHEMA
from riskline.session import path_exists

SCORED_TABLE = "scored_transactions"
ALERTS_TABLE = "fraud_alerts"
PROFILES_TABLE = "user_daily_profiles"

# Which run or micro-batch wrote a row of the scored and alerts tables.
WRITER = "written_by"
BATCH_RUN = "run-"  # how the names of batch runs begin; streams have names of their own

# Sort keys inside each day partition of each table.
SCORED_CLUSTER = ("risk_band", "country", "user_id")
ALERTS_CLUSTER = ("risk_score", "country", "user_id")
PROFILES_CLUSTER = ("user_id",)


def _ddl(schema) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def create_risk_tables(spark: SparkSession, database: str, root: str | None = None, replace: bool = False) -> list[str]:
    """Declare the scored, alerts and profile tables in ``database``.

    The tables are managed, so dropping a partition removes its files.  With
    ``replace`` the scored and alerts tables are dropped first; the profile
    table is only created when absent.  Returns the three table names.
    """
    location = f" LOCATION '{root}'" if root else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{location}")
    scored, alerts, profiles = (f"`{database}`.`{t}`" for t in (SCORED_TABLE, ALERTS_TABLE, PROFILES_TABLE))
    for table in (scored, alerts):
        if replace:
            spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({_ddl(SCORED_SCHEMA)}, `event_date` date, `{WRITER}` string) "
            f"USING parquet PARTITIONED BY (event_date, {WRITER})"
        )
    spark.sql(f"CREATE TABLE IF NOT EXISTS {profiles} ({_ddl(PROFILE_SCHEMA)}) USING parquet PARTITIONED BY (profile_date)")
    return [f"{database}.{t}" for t in (SCORED_TABLE, ALERTS_TABLE, PROFILES_TABLE)]


def with_event_date(scored: DataFrame) -> DataFrame:
    """Scored rows with their UTC ``event_date`` partition column."""
    return scored.select(*SCORED_COLUMNS, utc_date(F.col("event_time")).alias("event_date"))


def _table_columns(spark: SparkSession, table: str) -> list[str]:
    return spark.table(table).columns


def replace_partitions(df: DataFrame, table: str, partition_col: str, cluster: Sequence[str] = ()) -> None:
    """Replace exactly the partitions of ``table`` that ``df`` has rows for.

    Rows are rebalanced on the partition column (AQE splits a heavy day over
    several tasks and merges light ones) and sorted inside each task by the
    cluster keys.  Other partitions are left as they are.
    """
    spark = df.sparkSession
    ordered = df.select(*_table_columns(spark, table))
    ordered = ordered.hint("rebalance", partition_col).sortWithinPartitions(partition_col, *cluster)
    # insertInto takes the overwrite mode from the session, not from write options.
    key = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(key, None)
    spark.conf.set(key, "dynamic")
    try:
        ordered.write.insertInto(table, overwrite=True)
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


def day_parts(spark: SparkSession, table: str, writer: str | None = None) -> list[tuple[str, str]]:
    """The day and writer of each partition of a scored or alerts table, or of one writer's."""
    chosen = f" PARTITION ({WRITER} = '{writer}')" if writer else ""
    names = [r["partition"].split("/") for r in spark.sql(f"SHOW PARTITIONS {table}{chosen}").collect()]
    return [(day.split("=", 1)[1], by.split("=", 1)[1]) for day, by in names]


def _drop_parts(spark: SparkSession, table: str, parts: Iterable[tuple[str, str]]) -> None:
    specs = [f"PARTITION (event_date = '{day}', {WRITER} = '{by}')" for day, by in parts]
    if specs:
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {', '.join(specs)}")


def append_rows(scored: DataFrame, table: str, writer: str, cluster: Sequence[str] = SCORED_CLUSTER,
                gather_days: bool = True) -> None:
    """Add rows to a scored or alerts table as one writer's, in place of what that writer added before.

    Rows of other writers stay, also on the same days, so repeating the call changes nothing.  Without
    ``gather_days``, rows that span few days are not moved to bring each day's together.
    """
    spark = scored.sparkSession
    _drop_parts(spark, table, day_parts(spark, table, writer))
    rows = with_event_date(scored).withColumn(WRITER, F.lit(writer)).select(*_table_columns(spark, table))
    rows = rows.hint("rebalance", "event_date") if gather_days else rows
    rows.sortWithinPartitions("event_date", *cluster).write.insertInto(table)


def replace_days(scored: DataFrame, table: str, cluster: Sequence[str] = SCORED_CLUSTER,
                 old: Sequence[tuple[str, str]] | None = None, emptied: Iterable = ()) -> set[str]:
    """Replace the days that ``scored`` has rows for, and clear the ``emptied`` ones; other days stay.

    Returns the days replaced.

    The old partitions (``old``, or all there are) go after the new rows are written, so the rows
    may come from the table itself.  List them before reading the table if a stream may add to it
    meanwhile.  A run that stops in between leaves both; the next one removes the old.
    """
    spark = scored.sparkSession
    old = day_parts(spark, table) if old is None else old
    writer = f"{BATCH_RUN}{uuid.uuid4().hex[:12]}"
    append_rows(scored, table, writer, cluster)
    days = {day for day, _ in day_parts(spark, table, writer)} | {str(day) for day in emptied}
    _drop_parts(spark, table, [part for part in old if part[0] in days])
    return days


def write_scored(scored: DataFrame, table: str) -> set[str]:
    """Replace the days that ``scored`` covers, and return them."""
    return replace_days(scored, table)


def write_alerts(alerts: DataFrame, table: str, days: Iterable | None = None) -> None:
    """Replace the alerts of the given days, or of all, also where none are left."""
    old = day_parts(alerts.sparkSession, table)
    replace_days(alerts, table, ALERTS_CLUSTER, old, {day for day, _ in old} if days is None else days)


def write_profiles(profiles: DataFrame, table: str) -> None:
    replace_partitions(profiles, table, "profile_date", PROFILES_CLUSTER)


def drop_days(spark: SparkSession, table: str, days: Iterable, old: Sequence[tuple[str, str]] | None = None) -> None:
    """Drop days of a scored or alerts table with their files, or only the ``old`` partitions of them."""
    days = {str(day) for day in days}
    _drop_parts(spark, table, [part for part in (day_parts(spark, table) if old is None else old) if part[0] in days])


def read_scored(spark: SparkSession, table: str, columns: Sequence[str] = SCORED_COLUMNS) -> DataFrame:
    """Read the scored (or alerts) table, keeping ``event_date`` for partition filters."""
    df = spark.table(table)
    keep = list(columns) + (["event_date"] if "event_date" in df.columns and "event_date" not in columns else [])
    return df.select(*keep)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the archive with ``year``, ``month`` and ``day`` as zero-padded text; empty if there is none yet."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], ARCHIVE_SCHEMA)
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(path)


def archive_day(df: DataFrame) -> DataFrame:
    """The UTC date spelled by the archive's directory columns, as ``archive_date``."""
    return df.withColumn(
        "archive_date", F.make_date(F.col("year").cast("int"), F.col("month").cast("int"), F.col("day").cast("int"))
    )


def write_archive(rows: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write archive rows, replacing only the day directories they cover.

    Rows are range-partitioned on (day, event_time) so a heavy day spreads over
    several tasks, and each task writes its slice of a day in event-time order.
    """
    (
        rows.select(*SCORED_COLUMNS, *ARCHIVE_PARTITIONS)
        .repartitionByRange(*ARCHIVE_PARTITIONS, "event_time")
        .sortWithinPartitions(*ARCHIVE_PARTITIONS, "event_time")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", compression)
        .partitionBy(*ARCHIVE_PARTITIONS)
        .parquet(path)
    )
