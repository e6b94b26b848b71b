"""How far the word use of each source lies from that of the others, per language.

Every task folds whole documents into stripes: one hash entry per term, with the number of its documents
and its occurrences per source. Stripes leave a task when they fill its share of memory and at its end, and are merged
by key. A merged stripe holds all counts of its term, so it gives the term's part of every divergence directly.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from homestat.llm.storage import written

#: Distinct terms of documents, added up, that a task holds before it hands its stripes on.
HELD_TERMS = 1_500_000
#: Bytes of a text that are split into words at a time.
SLICE = 1 << 22

# Other ASCII characters than letters separate words; A-Z are taken as a-z.
_LETTERS = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in bytes(range(256)).lower())


def _word_lists(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text, a slice at a time."""
    at = 0
    while at < len(text):
        end = at + SLICE
        # A slice ends where a word does; every byte below "A" separates words.
        while end < len(text) and _LETTERS[text[end]] != 32:
            end += 1
        yield text[at:end].translate(_LETTERS).split()
        at = end


def _fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Stripes of the documents of a task, a row per term and source; rows without a term name every source met.

    Terms and sources get numbers as they are met. A document adds its distinct terms with their counts, and the
    stripes add these up.
    """
    terms, groups, held, n_held = defaultdict(), {}, [], 0
    terms.default_factory = terms.__len__

    def stripes() -> Iterator[pd.DataFrame]:
        lang, source = (np.array(names, object) for names in zip(*groups, strict=True))
        yield pd.DataFrame({"lang": lang, "term": None, "source": source, "docs": 0, "n": 0})
        group, term, n = zip(*held, strict=True)
        key = np.repeat(np.array(group), list(map(len, term))) + np.concatenate(term).astype(np.int64) * len(groups)
        key, at = np.unique(key, return_inverse=True)
        n = np.concatenate(n)
        docs, n = np.bincount(at, minlength=len(key)), np.bincount(at, n, len(key)).astype(np.int64)
        name = np.array([term.decode("utf-8", "replace") for term in terms] or [""], object)
        for k in range(0, len(key), 100_000):
            part = slice(k, k + 100_000)
            term, group = np.divmod(key[part], len(groups))
            yield pd.DataFrame({"lang": lang[group], "term": name[term], "source": source[group], "docs": docs[part], "n": n[part]})

    for batch in batches:
        for lang, source, text in zip(batch["lang"], batch["source"], batch["text"], strict=True):
            group, found = groups.setdefault((lang, source), len(groups)), Counter()
            for words in _word_lists(text):
                found.update(words)
            own = np.fromiter(map(terms.__getitem__, found), np.int32, len(found))
            held.append((group, own, np.fromiter(found.values(), np.int64, len(found))))
            n_held += len(own)
            if n_held > HELD_TERMS:
                yield from stripes()
                terms.clear(), groups.clear(), held.clear()
                n_held = 0
    if held:
        yield from stripes()


def billionths(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """floor(10**9 * count / total), exact for totals up to 9 * 10**15 that no count passes."""
    share = 0
    for _ in range(3):
        count = count * 1000
        share, count = share * 1000 + count // total, count % total
    return share


def _divergences(smoothing: int):
    """Stripes to parts of divergences, between two sources of a language or for a term; sources by their numbers."""

    def compare(stripes: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pairs = {}
        for batch in stripes:
            for lang, rows in batch.groupby("lang", sort=False):
                total = rows["totals"].iloc[0]
                added = smoothing * rows["terms"].iloc[0]
                sums = pairs.setdefault(lang, np.zeros((len(total), len(total)), np.int64))
                step = max(1, 2_000_000 // len(total))
                for part in (rows.iloc[at : at + step] for at in range(0, len(rows), step)):
                    count = np.zeros((len(part), len(total)), np.int64)
                    row = np.repeat(np.arange(len(part)), part["place"].map(len))
                    count[row, np.concatenate(part["place"].to_list())] = np.concatenate(part["n"].to_list())
                    own = 1 + billionths(count + smoothing, total + added)
                    whole = 1 + billionths(count.sum(axis=1) + smoothing, total.sum() + added)
                    for k in range(len(total)):
                        sums[k] += np.abs(own - own[:, k : k + 1]).sum(axis=0)
                    above = own - whole[:, None]
                    row, col = np.nonzero((count > 0) & (above > 0))
                    term = part["term"].to_numpy()[row]
                    yield pd.DataFrame({"lang": lang, "one": col, "two": -1, "term": term, "value": above[row, col]})
        for lang, sums in pairs.items():
            one, two = np.nonzero(~np.eye(len(sums), dtype=bool))
            yield pd.DataFrame({"lang": lang, "one": one, "two": two, "term": None, "value": sums[one, two]})

    return compare


def source_divergences(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
    min_docs: int = 30, smoothing: int = 5, top: int = 50,
) -> DataFrame:
    """lang, source, part, item, value and rank: how each source of a language differs.

    Terms are runs of letters and non-ASCII characters, A-Z taken as a-z; a language keeps those that at least
    `min_docs` of its documents have. A term's share in a source is one more than the billionths, rounded down, of
    its count among all kept terms there, with `smoothing` added to every count.

    Part "pair" has every other source of the language with the sum of differences between their shares over all
    kept terms. Part "term" has the `top` terms that the source uses more than the whole language does, with that
    difference. Ranks start at 1, highest value first, ties by item.

    A null text, language or source counts as empty. Sources without terms have shares by smoothing alone; without kept
    terms, values are 0. Repeated rows count each time, and other columns are ignored. An empty table gives an empty result.
    """
    lang, source, text = (F.coalesce(F.col(c), F.lit("")) for c in (lang_col, source_col, text_col))
    rows = docs.select(lang.alias("lang"), source.alias("source"), text.cast("binary").alias("text"))
    folded = rows.mapInPandas(_fold, "lang string, term string, source string, docs long, n long")
    merged = (
        folded.groupBy("lang", "term", "source").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"))
        .groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("stripe"))
    )
    merged = written(merged.where((F.col("docs") >= min_docs) | F.col("term").isNull()))

    groups = merged.select("lang", F.inline("stripe")).groupBy("lang", "source").agg(F.sum("n").alias("n"))
    terms = merged.groupBy("lang").agg(F.count("term").alias("terms"))
    of_lang = groups.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", "n"))).alias("groups")).join(terms, "lang")
    of_lang = written(of_lang)
    stripes = merged.where("term is not null").join(of_lang, "lang").select(
        "lang", "term", "terms", F.col("groups.n").alias("totals"), F.col("stripe.n").alias("n"),
        F.transform("stripe.source", lambda name: F.array_position("groups.source", name) - 1).alias("place"),
    )
    parts = stripes.mapInPandas(_divergences(smoothing), "lang string, one int, two int, term string, value long")
    parts = written(parts).join(of_lang.select("lang", F.col("groups.source").alias("names")), "lang").select(
        "lang", F.get("names", F.col("one")).alias("source"), F.coalesce("term", F.get("names", F.col("two"))).alias("item"),
        F.when(F.col("term").isNull(), "pair").otherwise("term").alias("part"), "value",
    )

    names = of_lang.select("lang", F.col("groups.source").alias("names"))
    pairs = names.select("lang", "names", F.explode("names").alias("source")).select("lang", "source", F.explode("names").alias("item"))
    sums = parts.where("part = 'pair'").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = pairs.where("source <> item").join(sums, ["lang", "source", "item"], "left").fillna(0, "value")
    pairs = pairs.withColumn("part", F.lit("pair"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    columns = ["lang", "source", "part", "item", "value", "rank"]
    pairs = pairs.withColumn("rank", F.row_number().over(order)).select(columns)
    most = parts.where("part = 'term'").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return pairs.union(most.select(columns))
