"""Keys that a stream has seen, in Spark's keyed state.

A micro-batch offers its keys and learns which of them no earlier micro-batch
held.  The keys lie in a RocksDB state store, partitioned by their hash, so the
work follows the keys offered, not those seen since the stream began.  Keys
never expire.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskline.session import path_exists
from riskline.streaming.batches import read_batch_range, read_batches, write_batch

STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class SeenKeys:
    """The keys seen so far, kept under ``path``; ``schema`` names and types their columns.

    The columns of ``about`` come back with each new key that was offered with them; the state does not keep them.
    """

    def __init__(self, path: str, schema: str, about: str = ""):
        self.path = path
        self.keys = schema
        self.schema = f"{schema}, {about}" if about else schema

    def first_time(self, keys: DataFrame, batch_id: int) -> DataFrame:
        """The distinct keys that no earlier micro-batch offered; from now on they count as seen.

        Of a key offered several times at once, what comes with it is that of any one.
        A replayed micro-batch gets the answer of its first attempt.
        """
        spark = keys.sparkSession
        offered = f"{self.path}/offered"
        # The state takes whatever files it has not read, so a micro-batch's files are completed once.
        if not path_exists(spark, f"{offered}/batch={batch_id}/_SUCCESS"):
            write_batch(keys, offered, batch_id)
        session = spark.newSession()
        for name in ("spark.sql.shuffle.partitions", "spark.sql.session.timeZone", "spark.sql.parquet.compression.codec"):
            session.conf.set(name, spark.conf.get(name))
        for name, value in STATE_STORE.items():
            session.conf.set(name, value)
        # A pattern, as Spark keeps the base folder, which earlier files share, only for patterns.
        source = session.readStream.schema(f"{self.schema}, batch BIGINT").option("basePath", offered)
        fresh = source.parquet(f"{offered}/batch={{{batch_id}}}").drop("batch").dropDuplicates(self._key_columns(spark))
        writer = fresh.writeStream.foreachBatch(lambda rows, _: write_batch(rows, f"{self.path}/new", batch_id))
        writer = writer.option("checkpointLocation", f"{self.path}/state").trigger(availableNow=True)
        writer.start().awaitTermination()
        return read_batch_range(spark, f"{self.path}/new", self.schema, batch_id, batch_id).drop("batch")

    def unseen(self, keys: DataFrame) -> DataFrame:
        """The distinct keys not seen so far, without marking them as seen; reads all keys."""
        spark = keys.sparkSession
        known = read_batches(spark, f"{self.path}/new", self.keys).drop("batch")
        return keys.dropDuplicates(known.columns).join(known, known.columns, "left_anti")

    def _key_columns(self, spark: SparkSession) -> list[str]:
        return spark.createDataFrame([], self.keys).columns
