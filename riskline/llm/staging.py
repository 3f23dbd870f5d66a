"""Intermediate tables in the shared folder, so a lost executor loses no step."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskline.session import ship_to_executors, work_folder


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back, cutting its lineage.

    The folder is new for each call and is deleted when the application ends.
    """
    spark = df.sparkSession
    folder = work_folder(spark, name)
    df.write.parquet(folder)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(path)
    return spark.read.schema(df.schema).parquet(folder)


def prepared(spark: SparkSession) -> SparkSession:
    """The session, with this package importable by the Python workers."""
    ship_to_executors(spark)
    return spark
