"""Packing tokenized documents into sequences of fixed length by minimum bin slack.

Which pieces share a sequence depends on their lengths alone, and there are at most as many
lengths as a sequence has tokens. So executors tokenize, cut and number the pieces of each
length, the driver packs the table of counts per length, and a join gives each piece its place.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from homestat.llm.storage import stored

#: How the vocabulary's texts are split before byte pairs are merged.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
END_OF_TEXT = "<|endoftext|>"


@cache
def _encoder(vocabulary: bytes):
    import tiktoken

    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
    return tiktoken.Encoding("packing", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def token_ids(text: str | None, vocabulary: bytes) -> list[int]:
    """Byte-pair ids of a text; the end-of-text string is one id, as in the public tokenizer."""
    return _encoder(vocabulary).encode(text or "", allowed_special={END_OF_TEXT}, disallowed_special=())


def fullest_combination(counts: dict[int, int], room: int) -> dict[int, int]:
    """Lengths, with how often each is used, whose sum comes nearest to `room` without passing it.

    Subset sums are the bits of one integer: shifting it by a length adds that length to every
    sum found so far. Long pieces are offered first, and the search ends once `room` is full.
    """
    sums, steps = 1, []
    for length in sorted((n for n in counts if n <= room), reverse=True):
        for _ in range(min(counts[length], room // length)):
            more = sums | (sums << length) & ((2 << room) - 1)
            if more == sums:
                break
            steps.append((length, sums))
            sums = more
        if sums >> room:
            break
    at, chosen = sums.bit_length() - 1, {}
    for length, before in reversed(steps):
        if not before >> at & 1:
            chosen[length] = chosen.get(length, 0) + 1
            at -= length
    return chosen


def pack_lengths(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Places for all pieces: (length, first, last, in_each, sequence, offset) per group of pieces.

    Pieces of one length are numbered from 0. Numbers first to last of the length lie in_each to a
    sequence, side by side from the offset, in sequences numbered upwards from `sequence`. Each
    sequence takes the longest piece left and the combination that leaves the least slack; the
    same combination is used again for as long as the counts allow.
    """
    left, used, sequence, places = dict(counts), dict.fromkeys(counts, 0), 0, []
    while left:
        longest = max(left)
        left[longest] -= 1
        chosen = fullest_combination({n: c for n, c in left.items() if c}, capacity - longest)
        left[longest] += 1
        chosen[longest] = chosen.get(longest, 0) + 1
        times, offset = min(left[n] // c for n, c in chosen.items()), 0
        for n, c in sorted(chosen.items(), reverse=True):
            places.append((n, used[n], used[n] + c * times - 1, c, sequence, offset))
            offset += n * c
            used[n] += c * times
            left[n] -= c * times
            if not left[n]:
                del left[n]
        sequence += times
    return places


def _pieces(docs: DataFrame, vocabulary: bytes, capacity: int, end_id: int, keep_ids: bool) -> DataFrame:
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            rows = []
            for doc, text in zip(batch["id"], batch["text"], strict=True):
                ids = np.array([*token_ids(text, vocabulary), end_id], "<u4")
                start = 0
                for piece in range(-(-len(ids) // capacity)):
                    end = start + ((len(ids) - start - 1) % capacity + 1 if not piece else capacity)
                    own = ids[start:end]
                    rows.append((doc, piece, start, len(own), zlib.crc32(own.tobytes()), task, seen[len(own)],
                                 own.astype("i4") if keep_ids else None))
                    seen[len(own)] += 1
                    start = end
            yield pd.DataFrame(rows, columns=["id", "piece", "start", "length", "ids_crc32", "task", "place", "ids"])

    return docs.mapInPandas(
        cut, "id long, piece int, start long, length long, ids_crc32 long, task int, place long, ids array<int>"
    )


def pack_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    vocabulary_file: str | None = None,
    capacity: int = 1024,
    end_id: int = 2,
    keep_ids: bool = True,
) -> DataFrame:
    """One row per piece: id, piece, start, length, ids_crc32, sequence_id, offset and ids.

    A document is its token ids and then `end_id`. Documents longer than `capacity` are cut into
    pieces of that length, the first of which may be shorter; others stay whole. Pieces fill
    sequences of at most `capacity` tokens without gaps. `ids` holds the piece's tokens, or null
    without `keep_ids`; ids_crc32 is the checksum of its ids as little-endian 32-bit numbers.
    `vocabulary_file` holds byte-pair ranks; by default it is byte_bpe_50k.tiktoken in the
    folder named by TOKENIZER_DIR.

    Null and empty texts are documents of `end_id` alone. Repeated rows are packed one by one.
    Other columns are ignored. An empty table gives an empty result.
    """
    path = vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        vocabulary = file.read()
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    pieces = stored(_pieces(docs, vocabulary, capacity, end_id, keep_ids))

    earlier = Window.partitionBy("length").orderBy("task")
    firsts = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    firsts = firsts.withColumn("first", F.sum("n").over(earlier) - F.col("n"))
    counts = firsts.groupBy("length").agg(F.sum("n")).collect()  # a row per length, at most `capacity`
    places = spark.createDataFrame(
        pack_lengths({int(n): int(c) for n, c in counts}, capacity),
        "length long, low long, high long, in_each long, sequence long, base long",
    )
    number = F.col("place") + F.col("first")
    return (
        pieces.join(firsts.drop("n"), ["length", "task"])
        .withColumn("number", number)
        .join(F.broadcast(places.withColumnRenamed("length", "size")), F.expr("length = size and number between low and high"))
        .select(
            F.col("id").alias(id_col), "piece", "start", "length", "ids_crc32",
            F.expr("sequence + (number - low) div in_each").alias("sequence_id"),
            F.expr("base + (number - low) % in_each * length").alias("offset"),
            "ids",
        )
    )
