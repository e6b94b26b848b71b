"""Removing passages that repeat across documents, found by content-defined chunks of lines.

The line breaks of a text depend on where it was wrapped, so texts are cut into lines anew: after the end of a sentence where one is
near, else after a word that its hash chooses. Of the rolling hashes over the hashes of neighbouring lines, the lowest in each
stretch sets a chunk's boundaries. All of this depends on nearby words alone, so a passage has the same chunks wherever it stands.

Chunks that occur more than once are compared with their first occurrence, those that touch as one passage. If the bytes of
their words are equal, the passage grows on both sides until the texts differ, and goes; the first occurrence stays.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homestat.llm.hashing import byte_sums, prefix_sums, span_hashes, word_spans
from homestat.llm.storage import stored, written

#: The most words in a line, the lines in a chunk, and the neighbouring chunks of which one is kept. As chunks are
#: no shorter than the way from one to the next, they leave no gaps.
LINE_WORDS, CHUNK_LINES, CHOICE = 6, 4, 4
#: Words next to a passage that it can grow by, on either side. Where more are equal, they hold another chunk.
AROUND = 2 * CHOICE * LINE_WORDS
#: Words after which a long passage goes on as another one, so that no row grows with its text.
PART_WORDS = 512
#: Bits of the filter that tells which rows cannot have repeated passages.
FILTER_BITS = 1 << 26
#: Parts into which the rows of a very common key are dealt for a join.
PARTS = 64
#: Bytes of texts that are cut into chunks at a time.
SLICE = 1 << 18

_STOPS = np.zeros(256, bool)
_STOPS[list(b".!?")] = True
_BLANK = b" \t\r\n\v\f"
#: First bytes of kana and Chinese characters, which are words of their own.
_ALONE = re.compile(rb"[\xe3-\xe9]")


def _words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words in UTF-8 bytes; kana and Chinese characters are words of their own."""
    starts, ends = word_spans(data)
    alone = np.flatnonzero((data >= 0xE3) & (data <= 0xE9))
    if len(alone):
        cuts = np.union1d(alone, alone + 3)
        starts, ends = np.setdiff1d(np.union1d(starts, cuts), ends), np.setdiff1d(np.union1d(ends, cuts), starts)
    return starts, ends


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The lowest of each `width` neighbouring values."""
    reach = 1
    while 2 * reach <= width:
        values, reach = np.minimum(values[:-reach], values[reach:]), 2 * reach
    rest = width - reach
    return np.minimum(values[: len(values) - rest], values[rest:])


def _chosen(values: np.ndarray, width: int, step: int) -> np.ndarray:
    """Whether each value is the lowest of some `width` neighbours without a zero; zeros keep texts apart.

    Of equal values in a row, every `step`-th counts, so that a word said a thousand times is not as many lines.
    """
    lowest = _lowest(np.pad(values, width), width)
    begins = np.flatnonzero(np.append(True, values[1:] != values[:-1])[: len(values)])
    run = np.arange(len(values)) - np.repeat(begins, np.diff(np.append(begins, len(values))))
    return (values == ~_lowest(~lowest, width)[1:-1]) & (values > 0) & (run % step == 0)


def line_chunks(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """text, hash, low, high, least and most of all chunks.

    `text` is the number of the text, `low` its word that begins the chunk and `high` the one after its end. A passage that
    holds no other chunk lies from `least` to `most`.
    """
    data = np.frombuffer(b"\n".join(texts), np.uint8)
    starts, ends = _words(data)
    text = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), starts, "right")
    first = np.flatnonzero(np.diff(text, prepend=-1))
    words = span_hashes(byte_sums(data), starts, ends)

    apart, place = np.zeros(len(words) + len(texts), np.uint64), np.arange(len(words)) + text
    apart[place] = np.where(_STOPS[data[ends - 1]], words >> np.uint64(8), words)
    edges = np.union1d(np.append(first, len(words)), np.flatnonzero(_chosen(apart, LINE_WORDS, LINE_WORDS)[place]) + 1)
    lines, of = span_hashes(prefix_sums(words), edges[:-1], edges[1:]), text[edges[:-1]]
    at = np.arange(max(len(lines) - CHUNK_LINES + 1, 0))
    chunks = span_hashes(prefix_sums(lines), at, at + CHUNK_LINES)
    chunks[of[at] != of[at + CHUNK_LINES - 1]] = 0
    kept = np.flatnonzero(_chosen(chunks, CHOICE, CHUNK_LINES))

    of, begin, size = of[kept], np.zeros(len(texts), np.int64), np.bincount(text, minlength=len(texts))
    begin[text[first]] = first
    low, high = edges[kept] - begin[of], edges[kept + CHUNK_LINES] - begin[of]
    apart = np.diff(of) > 0
    least = np.where(np.append(True, apart)[: len(of)], 0, np.roll(low, 1) + 1)
    most = np.where(np.append(apart, True)[: len(of)], size[of], np.roll(high, -1) - 1)
    return of, chunks[kept].view(np.int64), low, high, least, most


def _chunks(rows: DataFrame) -> DataFrame:
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            part = np.cumsum(batch["text"].map(len)) // SLICE
            for _, texts in batch.groupby(part.to_numpy()):
                of, *found = line_chunks(texts["text"].to_list())
                found = dict(zip(("hash", "at", "high", "least", "most"), found, strict=True))
                yield pd.DataFrame({"id": texts["id"].to_numpy()[of], "row": texts["row"].to_numpy()[of]} | found)

    return rows.mapInPandas(cut, "id long, row long, hash long, at int, high int, least int, most int")


def _flagged(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """`rows` with `may`, false only where `row` is not in the one column of `keys`.

    The filter that is broadcast has one bit per value modulo FILTER_BITS, 64 to a row, so its size is fixed.
    """
    bit = F.pmod(F.col(keys.columns[0]), F.lit(FILTER_BITS))
    slots = keys.select(F.shiftright(bit, 6).alias("_slot"), F.expr("1L").alias("_one"), (bit % 64).cast("int").alias("_bit"))
    slots = slots.groupBy("_slot").agg(F.expr("bit_or(shiftleft(_one, _bit))").alias("_bits"))
    own = F.pmod("row", F.lit(FILTER_BITS))
    found = (F.shiftright(own, 6) == F.col("_slot")) & (F.getbit("_bits", (own % 64).cast("int")) == 1)
    return rows.join(F.broadcast(slots), found, "left").withColumn("may", F.col("_slot").isNotNull()).drop("_slot", "_bits")


def _common(keys: DataFrame, key: Column) -> list[int]:
    """The values of `key` that more than a thousandth of the rows have, so at most a thousand."""
    counts = keys.groupBy(key.alias("key")).agg(F.count("*").alias("n"))
    total = keys.count()
    return [key for key, _ in counts.where(F.col("n") * 1000 > total).collect()]


def _with_first(places: DataFrame) -> DataFrame:
    """`places` with the first place of the same hash; those of a very common hash are met in many tasks."""
    firsts = stored(places.groupBy("hash").agg(F.min(F.struct("id", "row", "at")).alias("first"), F.count("*").alias("n")).where("n > 1"))
    total = firsts.agg(F.sum("n")).first()[0] or 0
    common = F.col("hash").isin([r.hash for r in firsts.where(F.col("n") * 1000 > total).select("hash").collect()])
    parts = F.when(common, F.sequence(F.lit(0), F.lit(PARTS - 1))).otherwise(F.array(F.lit(0)))
    places = places.withColumn("of", F.when(common, F.pmod("row", F.lit(PARTS)).cast("int")).otherwise(0))
    return places.join(firsts.select("hash", "first", F.explode(parts).alias("of")), ["hash", "of"]).drop("of")


def _copies(later: DataFrame, min_words: int) -> DataFrame:
    """Passages of touching chunks that repeat touching chunks of one text, both as spans of words."""
    in_text = Window.partitionBy("id", "row").orderBy("at")
    # Where all chunks around are unique, what lies between them must have enough words.
    follows = (F.lag("at").over(in_text) == F.col("at")) | (F.lag("at").over(in_text) + 1 == F.col("least"))
    later = later.withColumn("apart", (~F.coalesce(follows, F.lit(False))).cast("int")).withColumn("stretch", F.sum("apart").over(in_text))
    stretch = Window.partitionBy("id", "row", "stretch")
    later = later.withColumn("room", F.max("most").over(stretch) - F.min("least").over(stretch)).where(F.col("room") >= min_words)

    later = later.select(
        "id", "row", "at", "high", F.col("first.id").alias("from_id"), F.col("first.row").alias("from_row"),
        (F.col("at") - F.col("first.at")).alias("shift"), F.expr(f"first.at div {PART_WORDS}").alias("part"),
    )
    copy = ["from_id", "from_row", "shift", "part"]
    in_copy = Window.partitionBy("id", "row").orderBy(*copy, "at")
    follows = F.col("at") <= F.lag("high").over(in_copy)
    for name in copy:
        follows &= F.col(name) == F.lag(name).over(in_copy)
    return (
        later.withColumn("begins", (~F.coalesce(follows, F.lit(False))).cast("int"))
        .withColumn("number", F.sum("begins").over(in_copy))
        .groupBy("id", "row", "number", *copy)
        .agg(F.min("at").alias("low"), F.max("high").alias("high"))
        .select(
            "id", "row", "low", "high", "from_id", "from_row",
            (F.col("low") - F.col("shift")).alias("from_low"), (F.col("high") - F.col("shift")).alias("from_high"),
        )
    )


def _passages(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """`wanted`, spans of words, with their first byte and the bytes before, in and after them."""
    fields = wanted.columns[2:]
    spans = wanted.groupBy("id", "row").agg(F.collect_list(F.struct(*fields)).alias("spans"))
    joined = _flagged(rows, wanted.select("row")).where("may").join(spans, ["id", "row"])

    def look(text: bytes, low: np.ndarray, high: np.ndarray) -> Iterator[tuple[int, bytes, bytes, bytes]]:
        starts, ends = _words(np.frombuffer(text, np.uint8))
        places = starts[np.maximum(low - AROUND, 0)], starts[low], ends[high - 1], ends[np.minimum(high + AROUND, len(ends)) - 1]
        for a, b, c, d in zip(*(place.tolist() for place in places), strict=True):
            yield b, text[a:b], text[b:c], text[c:d]

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch.iloc[at : at + 200]
                own = np.repeat(np.arange(len(part)), part["low"].map(len))
                out = pd.DataFrame({name: np.concatenate(part[name].to_list()) for name in fields})
                found = [x for row in zip(part["text"], part["low"], part["high"], strict=True) for x in look(*row)]
                found = pd.DataFrame(found, columns=["start", "before", "body", "after"])
                yield pd.concat([out, found], axis=1).assign(id=part["id"].to_numpy()[own], row=part["row"].to_numpy()[own])

    types = dict(wanted.dtypes)
    schema = ", ".join(f"{name} {types[name]}" for name in [*fields, "id", "row"])
    arrays = joined.select("id", "row", "text", *(F.col(f"spans.{name}").alias(name) for name in fields))
    return arrays.mapInPandas(cut, f"{schema}, start long, before binary, body binary, after binary")


def _split(text: bytes) -> list[bytes]:
    """The words of a text."""
    if not _ALONE.search(text):
        return text.split()
    return [text[a:b] for a, b in zip(*_words(np.frombuffer(text, np.uint8)), strict=True)]


def _equal_words(one: list[bytes], two: list[bytes]) -> int:
    """How many words two texts have in common before the first difference."""
    n = 0
    for a, b in zip(one, two, strict=False):
        if a != b:
            break
        n += 1
    return n


def _place(text: bytes, words: list[bytes], n: int) -> int:
    """The first byte after `n` of the words of a text."""
    at = 0
    for word in words[:n]:
        at = text.index(word, at) + len(word)
    return at


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The copies whose words equal those of the original before them, grown on both sides."""
    key, first = None, None
    columns = ["source", "of", "copy", "id", "row", "start", "low", "high", "before", "body", "after"]
    for batch in batches:
        out = []
        for source, of, copy, name, row, start, low, high, before, body, after in zip(*(batch[c].tolist() for c in columns), strict=True):
            if not copy:
                key, first = (source, of), (_split(before)[::-1], body, _split(after))
            elif (source, of) == key and (body == first[1] or body.split() == first[1].split()):
                words = _split(before), _split(after)
                head, tail = _equal_words(words[0][::-1], first[0]), _equal_words(words[1], first[2])
                end = start + len(body) + _place(after, words[1], tail)
                if head:
                    kept = len(words[0]) - head
                    skipped = _place(before, words[0], kept)
                    start -= len(before) - before.index(words[0][kept], skipped)
                out.append((name, row, start, end, low - head, high + tail))
        yield pd.DataFrame(out, columns=["id", "row", "start", "end", "low", "high"])


def _rows(docs: DataFrame, id_col: str, text_col: str, *columns: Column) -> DataFrame:
    row = F.xxhash64(id_col, text_col).alias("row")
    return docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(-1)).alias("id"), row, *columns)


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 30) -> DataFrame:
    """id, row and spans of every text that repeats passages of earlier ones.

    `row` is the hash of id and text, and `spans` an array of (start, end) in UTF-8 bytes, in order. A span has at least
    `min_words` words, all in passages that occur in a row with a smaller id, or earlier in the same text. A passage is
    found if it holds a whole chunk, as 999 of 1,000 passages of 50 words do, and four of five of 30 words. Rows that repeat
    both id and text count as one. Null, empty and short texts have no spans.
    """
    rows = _rows(docs.where(F.col(text_col).isNotNull()), id_col, text_col, F.col(text_col).cast("binary").alias("text"))
    chunks = written(_chunks(rows))
    repeated = chunks.groupBy("hash").count().where("count > 1").select("hash")
    places = _flagged(chunks.withColumnsRenamed({"row": "_row", "hash": "row"}), repeated).where("may").drop("may")
    later = _with_first(places.withColumnsRenamed({"row": "hash", "_row": "row"}))
    # Within a text, a chunk that overlaps its first occurrence is no copy of it.
    elsewhere = (F.col("id") != F.col("first.id")) | (F.col("row") != F.col("first.row"))
    copies = stored(_copies(later.where(elsewhere | (F.col("first.at") + F.col("high") - F.col("at") <= F.col("at"))), min_words))

    source = F.xxhash64("from_id", "from_row", "from_low", "from_high")
    part = F.when(source.isin(_common(copies, source)), F.pmod("row", F.lit(PARTS)).cast("int")).otherwise(0)
    copies = copies.withColumns({"source": source, "of": part, "copy": F.lit(True)})
    originals = copies.select("from_id", "from_row", "from_low", "from_high", "source", "of", F.lit(False)).distinct()
    texts = _passages(rows, copies.select("id", "row", "low", "high", "source", "of", "copy").union(originals))
    by_source = texts.repartition("source", "of").sortWithinPartitions("source", "of", "copy")
    grown = by_source.mapInPandas(_compare, "id long, row long, start long, end long, low long, high long")

    # Passages that touch or overlap go as one.
    in_text = Window.partitionBy("id", "row").orderBy("low", "high")
    apart = F.col("low") > F.max("high").over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    spans = (
        grown.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int"))
        .withColumn("span", F.sum("apart").over(in_text.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("id", "row", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), (F.max("high") - F.min("low")).alias("words"))
        .where(F.col("words") >= min_words)
    )
    return spans.groupBy("id", "row").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))


def _without(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
    """Texts without their spans; white space before a span goes with it."""
    out = []
    for text, low, high in zip(texts, starts, ends, strict=True):
        if low is not None:
            kept = [text[a:b].rstrip(_BLANK) for a, b in zip([0, *high[:-1]], low, strict=True)]
            text = b"".join([*kept, text[high[-1] :]]).lstrip(_BLANK)
        out.append(text)
    return pd.Series(out, dtype=object)


def drop_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 30
) -> DataFrame:
    """`docs` without the passages of repeated_passages, and a new column `removed`.

    `removed` is the number of characters taken out; rows without a repeated passage keep their text as it is and have 0. A
    text that repeats others from end to end becomes empty. White space before a removed passage goes with it. Null and
    empty texts stay. A column named `removed` is replaced; the others stay, whatever their names. An empty table gives
    an empty result.
    """
    spans = stored(repeated_passages(docs, id_col, text_col, min_words))
    rows = _flagged(_rows(docs, id_col, text_col, F.struct("*").alias("doc")), spans.select("row"))
    joined = rows.where("may").join(spans, ["id", "row"], "left")
    text = F.col("doc")[text_col]
    # Else a filter on the new text would have every text cut a second time, by further Python workers.
    without = F.pandas_udf(_without, "binary").asNondeterministic()
    cut = without(text.cast("binary"), F.col("spans.start"), F.col("spans.end")).cast("string")

    def columns(text: Column, removed: Column) -> list[Column]:
        kept = [(text if name == text_col else F.col("doc")[name]).alias(name) for name in docs.columns if name != "removed"]
        return [*kept, removed.cast("int").alias("removed")]

    removed = F.coalesce(F.length(text) - F.length("cut"), F.lit(0))
    touched = joined.select("doc", cut.alias("cut")).select(columns(F.col("cut"), removed))
    return rows.where("not may").select(columns(text, F.lit(0))).union(touched)
