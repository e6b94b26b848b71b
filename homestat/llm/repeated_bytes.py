"""Removing bytes that a long string covers which also starts earlier, in any document.

This is prefix doubling over a suffix array that Spark sorts, on chosen positions only. Every string of `length` bytes has
an anchor, the lowest hash of `FIRST` bytes in it, which depends on its content alone. Strings that share an anchor are one row.

1. Rows are ranked by a part that all their strings have in common, then by the whole stretch that they cover. Spark
   sorts these pairs of ranks together with the position, so equal ones lie side by side, earliest first.
2. A row whose common part is unique holds no repeated string and drops out. A row equal to the one before it repeats earlier
   text in full.
3. Rows that share the common part but not the whole are split into shorter rows, whose common part is longer, and sorted
   again. In the last round the common part has the full length.

Rows are dealt to tasks by ranges that include the position, so even a passage that all documents have is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from homestat.llm.hashing import byte_sums, mix, span_hashes
from homestat.llm.storage import written

#: Bytes that strings of one row have in common in the first round.
FIRST = 32
#: Strings in a row in the rounds after the first; the last must be 1.
ROUNDS = (16, 1)
#: String starts that are worked on at a time.
SLICE = 1_000_000

ROWS = "id long, copy int, anchor long, low long, high long, common long, whole long"
ORDER = ["common", "whole", "id", "copy", "low"]


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The lowest of each `width` neighbouring values."""
    reach = 1
    while 2 * reach <= width:
        values, reach = np.minimum(values[:-reach], values[reach:]), 2 * reach
    return np.minimum(values[: len(values) - (width - reach)], values[width - reach :])


def _whole(sums: np.ndarray, low: np.ndarray, high: np.ndarray, anchor: np.ndarray, length: int) -> np.ndarray:
    """Hash of the stretch that strings starting from low to high cover, and of where in it their anchor lies."""
    return mix(span_hashes(sums, low, high + length) + (anchor - low).astype(np.uint64))


def anchored_rows(data: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """anchor, low, high, common and whole of the strings of a text, those that start from low to high in a row."""
    width = length - FIRST + 1
    for begin in range(0, len(data) - length + 1, SLICE):
        sums = byte_sums(data[begin : begin + SLICE + length - 1])
        at = np.arange(len(sums) - FIRST)
        ranks = span_hashes(sums, at, at + FIRST)
        # The place in the last 20 bits makes the first of equal ranks the lowest.
        place = np.uint64((1 << 20) - 1)
        anchor = (_lowest((ranks & ~place) | at.astype(np.uint64), width) & place).astype(np.int64)
        low = np.append(0, np.flatnonzero(anchor[1:] != anchor[:-1]) + 1)
        high, anchor = np.append(low[1:] - 1, len(anchor) - 1), anchor[low]
        yield anchor + begin, low + begin, high + begin, ranks[anchor], _whole(sums, low, high, anchor, length)


def split_rows(
    data: np.ndarray, anchor: np.ndarray, low: np.ndarray, high: np.ndarray, strings: int, length: int
) -> tuple[np.ndarray, ...]:
    """The same rows cut where the distance from the anchor is a multiple of `strings`, with longer common parts."""
    first, last = (anchor - high) // strings, (anchor - low) // strings
    of = np.repeat(np.arange(len(anchor)), last - first + 1)
    part = np.arange(len(of)) - np.repeat(np.cumsum(last - first + 1) - (last - first + 1), last - first + 1) + first[of]
    anchor, low, high = anchor[of], low[of], high[of]
    nearest = anchor - part * strings
    low, high = np.maximum(low, nearest - strings + 1), np.minimum(high, nearest)
    begin = low.min(initial=0)
    sums = byte_sums(data[begin:])
    common = span_hashes(sums, nearest - begin, nearest - strings + 1 + length - begin)
    if strings == 1:  # nothing is left to tell apart, so the first half makes the pair
        return anchor, low, high, common, span_hashes(sums, low - begin, low - begin + length // 2)
    return anchor, low, high, common, _whole(sums, low - begin, high - begin, anchor - begin, length)


def _frame(rows: list[tuple], found: list[tuple[np.ndarray, ...]]) -> pd.DataFrame:
    """Rows in the columns of ROWS; `rows` has the (id, copy) of each entry of `found`."""
    sizes = [len(part[0]) for part in found]
    keys = {name: np.repeat([row[k] for row in rows], sizes) for k, name in enumerate(("id", "copy"))}
    values = (np.concatenate(parts).astype(np.int64, copy=False) for parts in zip(*found, strict=True))
    return pd.DataFrame(keys | dict(zip(("anchor", "low", "high", "common", "whole"), values, strict=True)))


def _first_round(texts: DataFrame, length: int) -> DataFrame:
    def rank(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, found, held = [], [], 0
            for key, copy, text in zip(batch["id"], batch["copy"], batch["text"], strict=True):
                for part in anchored_rows(np.frombuffer(text, np.uint8), length):
                    rows.append((key, copy))
                    found.append(part)
                    held += len(part[0])
                    if held > 100_000:
                        yield _frame(rows, found)
                        rows, found, held = [], [], 0
            if found:
                yield _frame(rows, found)

    return texts.mapInPandas(rank, ROWS)


def _next_round(texts: DataFrame, rows: DataFrame, strings: int, length: int) -> DataFrame:
    wanted = rows.groupBy("id", "copy").agg(F.collect_list(F.struct("anchor", "low", "high")).alias("rows"))
    joined = texts.join(wanted, ["id", "copy"]).select("id", "copy", "text", "rows.anchor", "rows.low", "rows.high")

    def rank(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at : at + 500]
                found = [
                    split_rows(np.frombuffer(text, np.uint8), anchor, low, high, strings, length)
                    for text, anchor, low, high in zip(part["text"], part["anchor"], part["low"], part["high"], strict=True)
                ]
                yield _frame(list(zip(part["id"], part["copy"], strict=True)), found)

    return joined.mapInPandas(rank, ROWS)


def _judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Of sorted rows, those that repeat the row before, and those left open; unique ones go.

    Neighbours in other tasks are not seen, so the first row of a task is left open, and so is the first row of its last group.
    """
    last, held = None, None  # the last row, and the first of its group while no other whole was seen
    seen = pd.DataFrame()
    for batch in batches:
        # A row that stands twice comes from a repeated document, which is no earlier text.
        batch = pd.concat([seen, batch]).drop_duplicates(ORDER).iloc[len(seen) :]
        if not len(batch):
            continue
        seen = batch.iloc[-1:]
        common, whole = batch["common"].to_numpy(), batch["whole"].to_numpy()
        before = (common[0], whole[0]) if last is None else last
        grouped = common == np.append(before[0], common[:-1])
        repeats = grouped & (whole == np.append(before[1], whole[:-1]))
        if last is None:
            grouped[0] = repeats[0] = False
        fresh = np.flatnonzero(~repeats)
        opens = ~grouped[fresh]
        # A row that begins a group is open if the next fresh row is in the group too.
        left_open = ~opens | np.append(~opens[1:], False)
        if last is None:
            left_open[0] = True
        if held is not None and len(fresh):
            if not opens[0]:
                yield held.assign(repeats=False)
            held = None
        if len(fresh) and opens[-1] and not left_open[-1]:
            held = batch.iloc[fresh[-1:]]
        keep = repeats.copy()
        keep[fresh[left_open]] = True
        yield batch[keep].assign(repeats=repeats[keep])
        last = common[-1], whole[-1]
    if held is not None:
        yield held.assign(repeats=False)


def _judged(rows: DataFrame) -> DataFrame:
    return rows.repartitionByRange(*ORDER).sortWithinPartitions(*ORDER).mapInPandas(_judge, f"{ROWS}, repeats boolean")


def _cut(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Every text with what is left of it and the merged spans that go."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text, starts, ends in zip(batch["text"], batch["starts"], batch["ends"], strict=True):
                merged, kept, at = [], sha256(), 0
                if starts is not None:
                    order = np.argsort(starts, kind="stable")
                    starts, ends = starts[order], np.maximum.accumulate(ends[order])
                    begins = np.flatnonzero(np.append(True, starts[1:] > ends[:-1]))
                    merged = list(zip(starts[begins].tolist(), ends[np.append(begins[1:], len(ends)) - 1].tolist(), strict=True))
                for start, end in merged:
                    kept.update(text[at:start])
                    at = end
                kept.update(text[at:])
                out.append((len(text), sum(b - a for a, b in merged), merged, kept.hexdigest()))
            out = pd.DataFrame(out, columns=["n_bytes", "n_removed", "spans", "kept_sha256"])
            yield pd.concat([batch["id"].reset_index(drop=True), out], axis=1)

    spans = spans.groupBy("id", "copy").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    joined = texts.join(spans, ["id", "copy"], "left").select("id", "text", F.col("spans.start").alias("starts"), F.col("spans.end").alias("ends"))
    return joined.mapInPandas(cut, "id long, n_bytes long, n_removed long, spans array<struct<start:long,end:long>>, kept_sha256 string")


def repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 100) -> DataFrame:
    """One row per document: its id, n_bytes, n_removed, `spans` (start, end) to remove, and kept_sha256.

    Texts are taken as UTF-8 bytes. A byte goes if a string of `length` bytes covers it that also starts earlier: in a document with a
    smaller id, or before in the same one; the two may overlap. Strings are judged on the texts as given and never reach
    over two documents. Spans are in order and do not touch. kept_sha256 is the digest of the bytes that stay.

    A null text counts as empty, and texts shorter than `length` stay whole. Null ids come first. Rows that repeat an id are documents of
    their own, in the order of a hash of their text; those that repeat the text too count as one, and all get its result.
    Other columns are ignored. An empty table gives an empty result. `length` must exceed 2 * FIRST.
    """
    docs = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(-(2**63))).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    repeated = written(docs.groupBy("id").count().where("count > 1").select("id", F.lit(True).alias("again")))
    copy = F.when(F.col("again"), F.xxhash64("text").bitwiseAND(2**31 - 1)).otherwise(0).cast("int")
    texts = docs.join(repeated, "id", "left").select("id", copy.alias("copy"), F.col("text").cast("binary").alias("text"))

    judged = written(_judged(_first_round(texts, length)))
    found = []
    for strings in ROUNDS:
        found.append(judged.where("repeats"))
        judged = _judged(_next_round(texts, judged.where("not repeats"), strings, length))
    # What the last round leaves open lies at the edges of its tasks, so it is a few rows.
    earlier = Window.partitionBy("common", "whole").orderBy("id", "copy", "low")
    edges = judged.where("not repeats").withColumn("number", F.dense_rank().over(earlier)).where("number > 1").drop("number")
    spans = edges
    for part in (*found, judged.where("repeats")):
        spans = spans.union(part)
    spans = spans.select("id", "copy", F.col("low").alias("start"), (F.col("high") + length).alias("end"))
    return _cut(texts, spans).select(
        F.when(F.col("id") > -(2**63), F.col("id")).alias(id_col), "n_bytes", "n_removed", "spans", "kept_sha256"
    )
