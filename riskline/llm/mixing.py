"""Mixing sources to target weights by systematic sampling.

Within a source every document is expected the same number of times: the
source's target divided by its size.  Documents stand in a fixed order; the
running sum of expected copies, shifted by one random offset per source, crosses
a whole number once for each copy taken.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from riskline.llm.staging import staged

WEIGHTS = (5, 2, 1)
REPEATS = 3
# Documents of a source are ordered by size class (eight for each doubling), then
# by lane, then by id; sums run over lanes first, so no task orders a whole source.
LANES = 1024


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, repeats: int = REPEATS) -> DataFrame:
    """``source, source_size`` with the words each source should give: ``target``.

    Sources take ``weights`` in turn by code point, a null source last.  The sum of
    all sizes is shared by weight; no target exceeds ``repeats`` times its source's
    size, and what that frees is shared among the others by weight.
    """
    order = W.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    sizes = sizes.withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (turn + 1).cast("int")))
    sizes = sizes.withColumn("most", F.col("source_size") * float(repeats))
    # The sources that reach their limit are those with the least limit per weight.
    by_room = W.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_room.rowsBetween(W.unboundedPreceding, -1)
    rest = F.sum("source_size").over(W.partitionBy()) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    share = rest / F.sum("weight").over(by_room.rowsBetween(0, W.unboundedFollowing))
    sizes = sizes.withColumn("share", share).withColumn("full", F.col("share") * F.col("weight") > F.col("most"))
    # The first source below its limit sets the level of all later ones.
    first = F.when(~F.col("full"), F.struct(F.col("most") / F.col("weight"), (-F.col("share")).alias("share")))
    level = -F.min(first).over(W.partitionBy())["share"]
    target = F.least("most", F.coalesce(level * F.col("weight"), F.col("most")))
    return sizes.select("source", "source_size", target.alias("target"))


def mixture(docs: DataFrame, weights: Sequence[float] = WEIGHTS, repeats: int = REPEATS, seed: int = 0) -> DataFrame:
    """How often the mix takes each document.

    ``docs`` needs ``doc_id`` (unique), ``text`` and ``source``; other columns are
    ignored.  Returns ``doc_id, size`` (words), ``source_size``, ``target``,
    ``copies`` (0 to ``repeats``) and ``taken`` (words taken, repeats counted).  Null
    texts have size 0; null sources form one source.  The same rows and ``seed``
    give the same mix, whatever their partitioning.
    """
    sized = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source", word_count(F.col("text")).alias("size"))
    place = {
        "class": F.floor(8 * F.log2(F.col("size") + 1.0)).cast("int"),
        "lane": F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(LANES)).cast("int"),
    }
    sized = staged(sized.withColumns(place), "sizes")
    lanes = sized.groupBy("source", "class", "lane").agg(F.count("*").alias("docs"), F.sum("size").alias("size"))
    targets = source_targets(lanes.groupBy("source").agg(F.sum("size").alias("source_size")), weights, repeats)
    # Lanes of a source are bounded in number; their running counts give each lane's first place.
    earlier = W.partitionBy("source").orderBy("class", "lane").rowsBetween(W.unboundedPreceding, -1)
    lanes = lanes.select("source", "class", "lane", F.coalesce(F.sum("docs").over(earlier), F.lit(0)).alias("before"))
    lanes = lanes.join(targets, lanes.source.eqNullSafe(targets.source)).drop(targets.source)

    within = W.partitionBy("source", "class", "lane").orderBy("doc_id")
    ranked = sized.withColumn("place", F.row_number().over(within))
    here = ranked.source.eqNullSafe(lanes.source) & (ranked["class"] == lanes["class"]) & (ranked.lane == lanes.lane)
    placed = ranked.join(lanes, here).drop(lanes.source, lanes["class"], lanes.lane)
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64("source", F.lit(seed), F.lit("offset")), F.lit(1_000_003)) / 1_000_003.0
    rank = F.col("before") + F.col("place")
    copies = (F.floor(rank * expected + offset) - F.floor((rank - 1) * expected + offset)).cast("long")
    placed = placed.withColumn("copies", F.least(copies, F.lit(repeats)))
    return placed.select("doc_id", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken"))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mix of all documents, sources weighing 5, 2 and 1 in turn."""
    return mixture(spark.read.parquet(f"{tables_dir}/documents.parquet"))
