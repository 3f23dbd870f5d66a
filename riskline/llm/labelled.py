"""Fitting a classifier in one task, on a bounded sample of labelled documents."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fitted(docs: DataFrame, labels: DataFrame, label: str, rows: int, fit: Callable[[pa.Table], object]) -> object:
    """What ``fit`` makes of at most ``rows`` labelled documents.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and the 0/1 column
    ``label``; rows without a label are left out.  The sample is the same for the same
    tables.  ``fit`` gets a table with ``text`` and ``label``, in an order by chance.
    """
    chance = F.xxhash64("doc_id")
    sample = labels.where(F.col(label).isNotNull()).select("doc_id", F.col(label).cast("int").alias("label"))
    sample = F.broadcast(sample.orderBy(chance, "doc_id").limit(rows))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches([b.select(["text", "label"]) for b in batches], pa.schema({"text": pa.string(), "label": pa.int32()}))
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(fit(table.combine_chunks()))], pa.binary())], ["model"])

    rows_in_order = docs.select("doc_id", "text").join(sample, "doc_id").repartition(1).sortWithinPartitions(chance, "doc_id")
    found = rows_in_order.select("text", "label").mapInArrow(run, "model binary").first()
    return pickle.loads(found["model"]) if found else fit(pa.table({"text": pa.array([], pa.string()), "label": pa.array([], pa.int32())}))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))
