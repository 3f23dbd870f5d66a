"""Near-duplicate groups by SuperMinHash signatures, banding and exact confirmation.

Each text becomes a set of word shingles.  SuperMinHash visits a random
permutation of the signature's slots per element, so that its ranks are
correlated across slots: estimates vary less than with independent hashes, and
an element stops as soon as no slot can improve.  Texts with equal bands of
slots are candidates; every link is confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.llm.components import components
from riskline.llm.staging import prepared, staged
from riskline.llm.text import mix, shingle_sets

SLOTS = 128
BANDS = 32
# Signatures estimate the similarity to about 0.035; pairs this far below the
# threshold (four deviations) are not worth an exact comparison.
MARGIN = 0.14
# Partners of one text that are compared with it in one group, and members of a
# bucket, and about how many shingles of theirs, that one task compares with others.
PARTNERS = 64
BLOCK = 2048
BLOCK_SHINGLES = 2_000_000


def superminhash(sets: list[np.ndarray], slots: int = SLOTS) -> np.ndarray:
    """One row of ``slots`` 64-bit values per non-empty set of element hashes."""
    sizes = np.array([len(s) for s in sets])
    seeds = np.concatenate(sets) if len(sets) else np.zeros(0, np.uint64)
    owner = np.repeat(np.arange(len(sets)), sizes)
    order = np.tile(np.arange(slots, dtype=np.uint8 if slots <= 256 else np.uint16), (len(seeds), 1))
    best = np.full((len(sets), slots), np.iinfo(np.uint64).max, np.uint64)
    flat = best.reshape(-1)
    steps = mix(np.arange(slots, dtype=np.uint64))
    for rank in range(slots):
        if not len(seeds):
            break
        drawn = mix(seeds ^ steps[rank])
        rows = np.arange(len(seeds))
        other = rank + ((drawn & np.uint64(0xFFFF)) * np.uint64(slots - rank) >> np.uint64(16)).astype(np.intp)
        slot = order[rows, other]
        order[rows, other] = order[:, rank]
        # The rank leads the value: what an element gives later is larger.
        value = (np.uint64(rank) << np.uint64(48)) | (drawn >> np.uint64(16))
        np.minimum.at(flat, owner * slots + slot, value)
        open_sets = best.max(axis=1) >= np.uint64(rank + 1) << np.uint64(48)
        if not open_sets.all():
            going = open_sets[owner]
            seeds, owner, order = seeds[going], owner[going], order[going]
    return best


def _signatures(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, pending, held = batch.column(0).to_pylist(), [], 0
            row = 0
            for shingles in shingle_sets(batch.column(1), width):
                pending.append(shingles)
                held += len(shingles)
                row += 1
                if held > 100_000 or row == len(ids):
                    yield _rows(ids[row - len(pending) : row], pending)
                    pending, held = [], 0

    return run


def _rows(ids: list[int], sets: list[np.ndarray]) -> pa.RecordBatch:
    best = mix(superminhash(sets))
    per_band = SLOTS // BANDS
    weights = mix(np.arange(1, SLOTS + 1, dtype=np.uint64)) | np.uint64(1)
    bands = mix((best * weights).reshape(len(sets), BANDS, per_band).sum(axis=2) + np.arange(BANDS, dtype=np.uint64))
    full = [len(s) > 0 for s in sets]
    return pa.RecordBatch.from_pydict({
        "doc_id": pa.array(ids, pa.int64()),
        "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
        "set_a": pa.array([int(mix(s).sum().astype(np.int64)) for s in sets], pa.int64()),
        "set_b": pa.array([int(mix(s ^ np.uint64(0x5BF03635)).sum().astype(np.int64)) for s in sets], pa.int64()),
        "signature": pa.array([r.astype(np.uint16).tobytes() if ok else None for r, ok in zip(best, full, strict=True)], pa.binary()),
        "bands": pa.array([r.astype(np.int64) if ok else None for r, ok in zip(bands, full, strict=True)], pa.list_(pa.int64())),
    })


def _full_sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [s.tobytes() for s in shingle_sets(batch.column(1), width)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], ["doc_id", "shingles"])

    return run


def _confirm(percent: int):
    """Compares each partner with the text that leads its group; rows arrive leader first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leader, lead = None, np.zeros(0, np.uint64)
        for batch in batches:
            a, b = [], []
            for x, y, raw in zip(*(batch.column(n).to_pylist() for n in ("a", "b", "shingles")), strict=True):
                own = np.frombuffer(raw, np.uint64)
                if y is None:
                    leader, lead = x, own
                    continue
                assert leader == x, "partners must follow their leader"
                at = np.searchsorted(lead, own)
                both = int((lead[np.minimum(at, len(lead) - 1)] == own).sum())
                if 100 * both >= percent * (len(own) + len(lead) - both):
                    a.append(x)
                    b.append(y)
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return run


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough.

    Partners of one leader are dealt over groups of about ``PARTNERS``, so a text
    with thousands of near copies is compared by many tasks.
    """
    many = pairs.groupBy("a").agg(F.ceil(F.count("*") / PARTNERS).alias("parts"))
    leaders = many.select("a", F.explode(F.sequence(F.lit(0), F.col("parts").cast("int") - 1)).alias("part"))
    leaders = leaders.join(sets.withColumnRenamed("doc_id", "a"), "a").select("a", "part", F.lit(None).cast("long").alias("b"), "shingles")
    partners = pairs.join(many, "a").select("a", F.pmod(F.xxhash64("b"), F.col("parts")).cast("int").alias("part"), "b")
    partners = partners.join(sets.withColumnRenamed("doc_id", "b"), "b").select("a", "part", "b", "shingles")
    rows = leaders.unionByName(partners).repartition("a", "part")
    return rows.sortWithinPartitions("a", "part", F.col("b").asc_nulls_first()).mapInArrow(_confirm(percent), "a long, b long")


def _links(percent: int):
    """The links between members of one bucket that join components; rows arrive block by block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held = None, []
        for batch in batches:
            for row in batch.to_pylist():
                if (row["bucket"], row["i"], row["j"]) != key:
                    yield _compare(held, percent)
                    key, held = (row["bucket"], row["i"], row["j"]), []
                held.append(row)
        yield _compare(held, percent)

    return run


def _compare(rows: list[dict], percent: int) -> pa.RecordBatch:
    """Links that join components of one bucket's members, confirmed on full sets.

    Only pairs with near sizes and signatures are compared, and only in the first of
    the buckets they share.
    """
    links: list[tuple[int, int]] = []
    group = np.array([r["component"] for r in rows], np.int64)
    if len(np.unique(group)) > 1:
        bucket, i, j = rows[0]["bucket"], rows[0]["i"], rows[0]["j"]
        block, ids = np.array([r["block"] for r in rows]), np.array([r["doc_id"] for r in rows])
        marks = np.frombuffer(b"".join(r["signature"] for r in rows), np.uint16).reshape(len(rows), SLOTS)
        sets = [np.frombuffer(r["shingles"], np.uint64) for r in rows]
        sizes = np.array([len(s) for s in sets])
        earlier = [{b for b in r["visits"] if b < bucket} for r in rows]
        for x in range(len(rows)) if i == j else np.flatnonzero(block == i).tolist():
            others = (group != group[x]) & (ids < ids[x] if i == j else block == j)
            others = np.flatnonzero(others & (100 * np.minimum(sizes, sizes[x]) >= percent * np.maximum(sizes, sizes[x])))
            alike = (marks[others] == marks[x]).mean(axis=1)
            near = others[np.argsort(-alike, kind="stable")][: int((alike >= percent / 100 - MARGIN).sum())]
            for y in near.tolist():
                if group[y] != group[x] and earlier[x].isdisjoint(earlier[y]):
                    at = np.searchsorted(sets[x], sets[y])
                    both = int((sets[x][np.minimum(at, sizes[x] - 1)] == sets[y]).sum())
                    if 100 * both >= percent * (sizes[x] + sizes[y] - both):
                        links.append((int(ids[x]), int(ids[y])))
                        group[group == group[y]] = group[x]
    return pa.RecordBatch.from_arrays([pa.array([a for a, _ in links], pa.int64()), pa.array([b for _, b in links], pa.int64())], ["a", "b"])


def _apart(shared: DataFrame, groups: DataFrame, marks: DataFrame, sets: DataFrame) -> DataFrame:
    """Members of buckets that hold several components, with their sets, in blocks to compare."""
    members = shared.select("bucket", "doc_id").join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    members = members.join(marks.select("doc_id", "n_shingles"), "doc_id").withColumn("component", F.coalesce("component", "doc_id"))
    parts = F.ceil(F.greatest(F.count("*") / BLOCK, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int")
    split = members.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"), parts.alias("parts"))
    members = staged(members.join(split.where("low != high").select("bucket", "parts"), "bucket"), "apart")
    # A text is in at most as many buckets as there are bands.
    texts = members.groupBy("doc_id").agg(F.collect_list("bucket").alias("visits"))
    texts = texts.join(marks.select("doc_id", "signature"), "doc_id").join(sets, "doc_id")
    members = members.withColumn("block", F.pmod(F.xxhash64("doc_id"), "parts").cast("int"))
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    members = members.withColumns({"i": F.least("block", "other"), "j": F.greatest("block", "other")}).join(texts, "doc_id")
    members = members.repartition("bucket", "i", "j").sortWithinPartitions("bucket", "i", "j")
    return members.select("bucket", "i", "j", "block", "doc_id", "component", "visits", "signature", "shingles")


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by similar sets of word shingles.

    ``docs`` needs ``doc_id`` (unique) and ``text``; other columns are ignored.
    Two documents are linked when their shared shingles are at least ``percent``
    in a hundred of their united ones, and a group is everything reachable by links.
    Returns ``doc_id, n_shingles, component_id`` (the group's smallest id) and
    ``kept`` (whether the document is that one).  Documents without words (null,
    empty or blank texts) link with nothing and are kept.

    Equal sets are merged by aggregation first.  Of the rest, each text is compared
    with the most central member of the buckets it is in, which settles large groups
    of near copies in linear work; afterwards the members of a bucket that are still
    in separate components are compared if their signatures are near enough.  By a
    binomial estimate this misses about 1 in 10000 pairs at a similarity of exactly
    0.8, and fewer above.
    """
    spark = prepared(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    marks = staged(docs.mapInArrow(_signatures(width), "doc_id long, n_shingles long, set_a long, set_b long, signature binary, bands array<long>"), "signatures")
    key = ["n_shingles", "set_a", "set_b"]
    classes = marks.where("n_shingles > 0").groupBy(*key).agg(F.min("doc_id").alias("first_id"))
    firsts = marks.join(classes.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")

    buckets = firsts.select("doc_id", F.explode("bands").alias("bucket"))
    sizes = buckets.groupBy("bucket").agg(F.count("*").alias("size"), F.sum(F.xxhash64("doc_id").cast("decimal(38,0)")).alias("members"))
    # Buckets with the same members need one visit.
    sizes = sizes.where("size > 1").groupBy("size", "members").agg(F.min("bucket").alias("bucket"), F.count("*").alias("times"))
    shared = staged(buckets.join(sizes.select("bucket", "size", "times"), "bucket"), "buckets")
    central = shared.groupBy("doc_id").agg(F.sum(F.col("size") * F.col("times")).alias("weight"))
    weighed = shared.join(central, "doc_id")
    heads = weighed.groupBy("bucket").agg(F.max(F.struct("weight", (-F.col("doc_id")).alias("id"))).alias("head"))
    pairs = shared.join(heads.select("bucket", "head"), "bucket").where("-head.id != doc_id")
    # Each text is first compared with the central member it shares most buckets with.
    pairs = pairs.groupBy(F.col("doc_id").alias("b"), "head").agg(F.sum("times").alias("met"))
    pairs = pairs.groupBy("b").agg(F.max(F.struct("met", "head")).alias("best"))
    pairs = staged(pairs.select((-F.col("best.head.id")).alias("a"), "b"), "pairs")

    wanted = shared.select("doc_id").distinct()
    sets = staged(docs.join(wanted.hint("shuffle_hash"), "doc_id", "left_semi").mapInArrow(_full_sets(width), "doc_id long, shingles binary"), "sets")
    links = staged(_confirmed(pairs, sets, percent), "confirmed")
    groups = components(links)

    late = staged(_apart(shared, groups, marks, sets).mapInArrow(_links(percent), "a long, b long"), "late_links")
    if not late.isEmpty():
        groups = components(links.union(late))

    same = classes.join(groups.withColumnRenamed("node", "first_id"), "first_id", "left")
    same = same.select(*key, F.coalesce("component", "first_id").alias("component_id"))
    out = marks.select("doc_id", *key).join(same, key, "left")
    out = out.withColumn("component_id", F.coalesce("component_id", "doc_id"))
    return out.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents on four-word shingles at 80 % similarity."""
    return near_duplicate_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"), width=4)
