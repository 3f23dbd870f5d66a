"""Finds faults in conversations and repairs them with the fewest changes.

A sound conversation is empty, or an optional system turn and then pairs of a user and an
assistant turn.  Its grammar in Chomsky normal form has one nonterminal for each pair of
states, before and after a span of turns; a span's cell holds the cheapest edits for each.
Cells of single turns are closed under insertion, and longer spans are combined from their
two halves.  Any other cut gives the same cells, because every derivation can be bracketed
anew, so one cut per span is enough and a long conversation can be parsed in parts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskline.llm.staging import prepared, staged

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
CUT_SHORT = 5  # for leaving a truncated turn in place
WHITE = " \t\n\x0b\x0c\r"
ENDS = (".", "!", "?")

# What came last: nothing, system, user, assistant.  Each role leads on from some of them.
START, SYSTEM, USER, ASSISTANT = range(4)
STEPS = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
LEGAL = ("su", "ua", "au")
SPAN = 4096  # turns of one conversation parsed at once

# A span's cells: by state before and after, the cost and the edits, or None.
Cells = tuple[tuple[tuple[int, str] | None, ...], ...]


def _least(*choices: tuple[int, str] | None) -> tuple[int, str] | None:
    return min((c for c in choices if c is not None), default=None)


def joined(left: Cells, right: Cells) -> Cells:
    """The cells of two spans that follow each other.

    Edits of one span and equal cost never begin with one another, so the first
    in ASCII order of the whole is made of the first of each part.
    """
    return tuple(
        tuple(_least(*((a[0] + right[k][j][0], a[1] + right[k][j][1]) for k, a in enumerate(row) if a and right[k][j])) for j in range(4))
        for row in left
    )


def _insertions() -> Cells:
    """The cheapest insertions that lead from one state to another."""
    cells = [[(0, "") if i == j else None for j in range(4)] for i in range(4)]
    for _ in range(3):
        for i in range(4):
            for role in "ua":
                for before, after in STEPS[role].items():
                    if cells[i][before]:
                        cost, edits = cells[i][before]
                        cells[i][after] = _least(cells[i][after], (cost + COSTS[INSERT], edits + INSERT))
    return tuple(map(tuple, cells))


INSERTIONS = _insertions()


@lru_cache(maxsize=100)
def turn_cells(symbol: str) -> Cells:
    """The cells of one turn: its role's initial, in upper case if truncated, or ``-`` if it must go."""
    cells = [[(COSTS[DELETE], DELETE) if i == j else None for j in range(4)] for i in range(4)]
    extra = CUT_SHORT * symbol.isupper()
    for edit, roles in ((KEEP, symbol.lower()), (REROLE, "ua")) if symbol != "-" else ():
        for role in roles:
            for before, after in STEPS.get(role, {}).items():
                cells[before][after] = _least(cells[before][after], (COSTS[edit] + extra, edit))
    return joined(joined(INSERTIONS, tuple(map(tuple, cells))), INSERTIONS)


def span_cells(symbols: str) -> Cells:
    """The cells of a span of turns, from short spans up to the whole."""
    return _short_cells(symbols) if len(symbols) <= 8 else _halved(symbols)


def _halved(symbols: str) -> Cells:
    half = len(symbols) // 2
    return joined(span_cells(symbols[:half]), span_cells(symbols[half:])) if half else turn_cells(symbols)


_short_cells = lru_cache(maxsize=50_000)(_halved)


def best_edits(cells: Cells) -> tuple[int, str]:
    """Cost and edits of the cheapest repair of a whole conversation."""
    return _least(cells[START][START], cells[START][ASSISTANT])


SPANS = ("conv_id long, part int, nth int, first string, last string, first_turn long, last_turn long, turns long, "
         "blank long, duplicate long, truncated long, illegal long, costs array<long>, edits array<string>")
REPORT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _parser(span: int):
    """Turns in order to spans of one conversation each, with their cells."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, nth = TaskContext.get().partitionId(), 0
        for batch in batches:
            rows = batch.num_rows
            if not rows:
                continue
            conv = batch.column("conv_id").to_numpy()
            turn, known = batch.column("turn").fill_null(0).to_numpy(), batch.column("turn").is_valid().to_numpy(zero_copy_only=False)
            fault, initial = batch.column("fault").to_numpy(), "".join(batch.column("initial").to_pylist())
            starts = np.unique(np.concatenate((np.flatnonzero(np.diff(conv, prepend=conv[0] - 1)), np.arange(0, rows, span))))
            inner = np.ones(rows, bool)
            inner[starts] = False
            legal = np.array([False, *(initial[i : i + 2] in LEGAL for i in range(rows - 1))])
            new = known & ~(inner & np.roll(known, 1) & (np.roll(turn, 1) == turn))
            counts = [np.add.reduceat(x.astype(np.int64), starts) for x in (new, fault == 1, fault == 2, fault == 3, inner & ~legal)]
            symbols = "".join("-" if f in (1, 2) else i.upper() if f == 3 else i for i, f in zip(initial, fault.tolist(), strict=True))
            ends = np.append(starts[1:], rows)
            cells = [[c for row in span_cells(symbols[a:b]) for c in row] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
            firsts = [next((int(turn[i]) for i in range(a, b) if known[i]), None) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([
                pa.array(conv[starts]), pa.array(np.full(len(starts), part, np.int32)), pa.array(np.arange(nth, nth + len(starts), dtype=np.int32)),
                pa.array([initial[i] for i in starts]), pa.array([initial[i - 1] for i in ends]),
                pa.array(firsts, pa.int64()), pa.array(turn[ends - 1], mask=~known[ends - 1]), *map(pa.array, counts),
                pa.array([[c and c[0] for c in own] for own in cells], pa.list_(pa.int64())),
                pa.array([[c and c[1] for c in own] for own in cells], pa.list_(pa.string())),
            ], [f.split()[0] for f in SPANS.split(", ")])
            nth += len(starts)

    return parse


def _conclude(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans in order to one row for each conversation."""

    def report(spans: list[dict]) -> dict:
        cells = [tuple(tuple(None if s["costs"][i + j] is None else (s["costs"][i + j], s["edits"][i + j]) for j in range(4))
                       for i in range(0, 16, 4)) for s in spans]
        while len(cells) > 1:
            cells = [joined(*cells[i : i + 2]) if i + 1 < len(cells) else cells[i] for i in range(0, len(cells), 2)]
        cost, audit = best_edits(cells[0])
        sums = {k: sum(s[k] for s in spans) for k in ("blank", "duplicate", "truncated", "illegal", "turns")}
        for one, two in zip(spans[:-1], spans[1:], strict=True):
            sums["illegal"] += one["last"] + two["first"] not in LEGAL
            sums["turns"] -= one["last_turn"] is not None and one["last_turn"] == two["first_turn"]
        turns, lows = sums.pop("turns"), [s["first_turn"] for s in spans if s["first_turn"] is not None]
        gaps = spans[-1]["last_turn"] - lows[0] + 1 - turns if lows else 0
        return {"conv_id": spans[0]["conv_id"], "gaps": gaps, **sums, "cost": cost, "audit": audit}

    schema = pa.schema([(f.split()[0], pa.string() if f.endswith("string") else pa.int64()) for f in REPORT.split(", ")])
    spans: list[dict] = []
    for batch in batches:
        out = []
        for span in batch.to_pylist():
            if spans and spans[0]["conv_id"] != span["conv_id"]:
                out.append(report(spans))
                spans = []
            spans.append(span)
        yield pa.RecordBatch.from_pylist(out, schema)
    if spans:
        yield pa.RecordBatch.from_pylist([report(spans)], schema)


def _in_order() -> list[Column]:
    """Turns by number, those without one first; equal numbers by role and text."""
    return [F.col("turn").asc_nulls_first(), F.col("role"), F.col("head"), F.col("digest")]


def _readable(turns: DataFrame) -> DataFrame:
    """The four columns of each turn, and what orders texts without moving them."""
    text, role = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("text", "role"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    return rows.where("conv_id IS NOT NULL").withColumns({"head": F.substring("text", 1, 24), "digest": F.md5("text")})


def conversation_faults(turns: DataFrame, span: int = SPAN) -> DataFrame:
    """What is wrong with each conversation, and its cheapest repair.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored.  Null roles and
    texts count as empty, rows without ``conv_id`` are left out, and repeated rows are
    duplicates.  Each turn has at most one fault: blank, a duplicate of an earlier turn's role
    and text, or truncated (no ``.``, ``!`` or ``?`` at the end).  Returns ``conv_id, gaps``
    (numbers missing between the first and the last turn), ``blank, duplicate, truncated,
    illegal`` (neighbours whose roles may not follow each other), ``cost, audit``.  The audit
    has one letter for each edit: K keeps a turn, R changes its role, D deletes it, I inserts one.
    At most ``span`` turns of a conversation are parsed at once; the result is the same for any number.
    """
    prepared(turns.sparkSession)
    last = F.substring(F.rtrim("text", F.lit(WHITE)), -1, 1)
    ending = F.when(last == "", 1).when(~last.isin(*ENDS), 3).otherwise(0)
    initial = F.when(F.substring("role", 1, 1).isin("s", "u", "a"), F.substring("role", 1, 1)).otherwise("o")
    marks = _readable(turns).select("conv_id", "turn", "role", "head", "digest", initial.alias("initial"), ending.alias("ending"))
    # The first of equal turns, found by a partial aggregation; a row beside it with the same number is its copy.
    same = ["conv_id", "role", "digest"]
    alike = marks.groupBy(*same, "turn", "head", "initial", "ending").agg(F.count("*").alias("copies"))
    number = F.struct(F.col("turn").isNotNull().alias("known"), F.coalesce("turn", F.lit(0)).alias("turn"))
    firsts = alike.groupBy(*same).agg(F.min(number).alias("first"))
    marked = alike.join(firsts, same).select("conv_id", "turn", "role", "head", "digest", "initial", F.explode(F.transform(
        F.sequence(F.lit(1), F.col("copies")),
        lambda n: F.when((F.col("ending") != 1) & ((n > 1) | (number != F.col("first"))), 2).otherwise(F.col("ending")))).alias("fault"))
    ordered = marked.repartitionByRange("conv_id", *_in_order()).sortWithinPartitions("conv_id", *_in_order())
    spans = ordered.select("conv_id", "turn", "initial", "fault").mapInArrow(_parser(span), SPANS)
    return spans.repartition("conv_id").sortWithinPartitions("conv_id", "part", "nth").mapInArrow(_conclude, REPORT)


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each conversation's audit and then its turns in order, to the turns of the repaired one."""
    audit, at, state, place = "", 0, START, 0
    out: list[tuple] = []

    def add(conv: int, edit: str, role: str, text: str) -> None:
        nonlocal state, place
        if edit != KEEP:
            role = "assistant" if state == USER else "user"
        state = STEPS[role[0]][state]
        out.append((conv, place, role, text, edit))
        place += 1

    def insert(conv: int) -> None:
        nonlocal at
        while at < len(audit) and audit[at] == INSERT:
            add(conv, INSERT, "", "")
            at += 1

    for batch in batches:
        out = []
        for conv, is_turn, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "is_turn", "role", "text")), strict=True):
            if not is_turn:
                audit, at, state, place = text, 0, START, 0
            else:
                edit, at = audit[at], at + 1
                if edit != DELETE:
                    add(conv, edit, role, text)
            insert(conv)
        columns = zip(*out, strict=True) if out else [[]] * 5
        kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["conv_id", "place", "role", "text", "edit"])


def repaired_turns(turns: DataFrame, faults: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: ``conv_id, place`` (from 0), ``role, text, edit``.

    ``faults`` is what ``conversation_faults`` found in ``turns``.  Inserted turns have an empty
    text.  A conversation lies in one partition, its turns in order, and is streamed through it.
    """
    rows = _readable(turns).withColumn("is_turn", F.lit(True))
    audits = faults.select("conv_id", F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text"),
                           F.lit("").alias("head"), F.lit("").alias("digest"), F.lit(False).alias("is_turn"))
    rows = audits.unionByName(rows).repartition("conv_id").sortWithinPartitions("conv_id", "is_turn", *_in_order())
    return rows.select("conv_id", "is_turn", "role", "text").mapInArrow(_apply, "conv_id long, place long, role string, text string, edit string")


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    at, running = None, hashlib.sha256()
    for batch in batches:
        out = []
        for conv, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text")), strict=True):
            if conv != at:
                if at is not None:
                    out.append((at, running.hexdigest()))
                at, running = conv, hashlib.sha256()
            else:
                running.update(b"\n")
            running.update(f"{role}:{text}".encode())
        yield pa.RecordBatch.from_arrays([pa.array([c for c, _ in out], pa.int64()), pa.array([d for _, d in out], pa.string())], ["conv_id", "sha256"])
    if at is not None:
        yield pa.RecordBatch.from_arrays([pa.array([at]), pa.array([running.hexdigest()])], ["conv_id", "sha256"])


def repair_report(turns: DataFrame, span: int = SPAN) -> DataFrame:
    """``conversation_faults`` with ``repaired_sha256``, the digest of each repaired conversation's lines ``role:text``."""
    faults = staged(conversation_faults(turns, span), "faults")
    digests = repaired_turns(turns, faults).select("conv_id", "role", "text").mapInArrow(_digest, "conv_id long, sha256 string")
    digest = F.coalesce("sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256")
    return faults.join(digests, "conv_id", "left").select(*faults.columns, digest)
