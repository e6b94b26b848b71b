"""Near-duplicate documents by MinHash: exact classes of texts that share most shingles.

1. Each text becomes its set of word shingles, many universal hash minima of the set, and one
   key per band of minima. Texts with the same set are one node from here on.
2. Texts that share a band key are linked to the smallest of them. The components of these
   links (large-star and small-star) are neighbourhoods: any two similar texts share one.
3. Inside a neighbourhood, links are confirmed on the full shingle sets. Large neighbourhoods
   are cut into blocks and every two blocks meet in one task, so memory stays bounded and
   no pair is skipped, yet pairs are never written out.
4. The components of the confirmed links are the classes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homestat.llm.components import connected_components
from homestat.llm.hashing import mix, shingle_set
from homestat.llm.storage import stored

#: Bands and minima in a band. Two sets of similarity 0.8 share no band with probability
#: (1 - 0.8**8)**64, below 1 in 100,000; at 0.2, one pair in 6,000 shares one.
BANDS, ROWS = 64, 8

#: Shingles in a block of a large neighbourhood; a task holds two blocks.
BLOCK_SHINGLES = 4_000_000

_RANDOM = np.random.default_rng(20)
_FACTORS = _RANDOM.integers(0, 1 << 31, (BANDS * ROWS, 1), np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _RANDOM.integers(0, 1 << 32, (BANDS * ROWS, 1), np.uint32)
_FOLD = _RANDOM.integers(0, 1 << 63, ROWS, np.uint64) * np.uint64(2) + np.uint64(1)


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One 64-bit key per band, from the minima of BANDS * ROWS universal hashes of the set."""
    items = (shingles >> np.uint64(32)).astype(np.uint32)
    minima = np.full(BANDS * ROWS, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(items), 1024):
        hashed = _FACTORS * items[at : at + 1024]
        hashed += _SHIFTS
        np.minimum(minima, hashed.min(axis=1), out=minima)
    folded = (minima.reshape(BANDS, ROWS).astype(np.uint64) * _FOLD).sum(axis=1, dtype=np.uint64)
    return mix(folded + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def _signatures(docs: DataFrame, words: int) -> DataFrame:
    """id, n_shingles, the set's fingerprint (null if empty) and its band keys."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                items = shingle_set(text, words)
                if len(items):
                    spread = mix(items ^ np.uint64(len(items)))
                    prints = [int(x.sum(dtype=np.uint64)) for x in (items, spread)]
                    rows.append((len(items), "%016x%016x" % tuple(prints), band_keys(items)))
                else:
                    rows.append((0, None, None))
            yield pd.DataFrame(rows, columns=["n_shingles", "set_print", "bands"]).assign(
                id=batch["id"].to_numpy()
            )[["id", "n_shingles", "set_print", "bands"]]

    return docs.mapInPandas(sign, "id long, n_shingles long, set_print string, bands array<long>")


def linked_roots(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the position of the first set of its component.

    Two sets are linked if 100 * intersection >= percent * union. One set is compared with all
    others at a time. A pair inside one component needs no check, and every other pair has an
    end outside the largest component, so only those ends are compared with the rest.
    """
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    items, flat = np.unique(np.concatenate(sets), return_inverse=True)
    root, done, mark = np.arange(len(sets)), np.zeros(len(sets), bool), np.zeros(len(items), np.int32)
    while len(left := np.flatnonzero(~done & (root != np.bincount(root).argmax()))):
        i = left[0]
        own = flat[starts[i] : starts[i] + sizes[i]]
        mark[own] = 1
        common = np.add.reduceat(mark[flat], starts)
        mark[own] = 0
        joined = np.unique(root[100 * common >= percent * (sizes + sizes[i] - common)])
        root[np.isin(root, joined)] = joined[0]
        done[i] = True
    return root


def _confirmed(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (one, two) that connect the texts of each neighbourhood as its similar pairs do."""
    blocks = texts.groupBy("near").agg(
        F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks")
    )
    block = F.pmod(F.xxhash64("id"), "blocks").cast("int")
    tiles = (
        texts.join(blocks, "near")
        .withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "near", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"),
            "id", "text",
        )
    )

    def link(tile: pd.DataFrame) -> pd.DataFrame:
        sets = [shingle_set(text, words) for text in tile["text"]]
        filled = [k for k, items in enumerate(sets) if len(items)]
        ids, root = tile["id"].to_numpy()[filled], linked_roots([sets[k] for k in filled], percent)
        other = root != np.arange(len(root))
        return pd.DataFrame({"one": ids[other], "two": ids[root[other]]})

    return tiles.groupBy("near", "first", "second").applyInPandas(link, "one long, two long")


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """id, n_shingles, component_id and kept for every row of `docs`.

    Words are runs without white space, A-Z taken as a-z; a text is its set of distinct runs of
    `words` words, or its whole sequence if it has fewer. Texts are linked when
    100 * intersection >= percent * union. component_id is the smallest id reachable by links,
    the row's own included; kept marks the row whose id that is.

    Null, empty and blank texts have no shingles and are linked with nothing. Rows that repeat
    an id count as one document with the links of each. Rows with a null id stay alone, with a
    null component and kept. Other columns are ignored. An empty table gives an empty result.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = stored(_signatures(docs, words))
    first = (
        signed.where("set_print is not null and id is not null")
        .groupBy("set_print")
        .agg(F.min("id").alias("first"), F.first("bands").alias("bands"), F.max("n_shingles").alias("n_shingles"))
    )
    first = stored(first)
    keys = first.select("first", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.min("first").alias("least"), F.count("*").alias("n")).where("n > 1")
    near = connected_components(keys.join(shared, "key").where("first <> least").select("first", "least"))
    near = near.join(first.select(F.col("first").alias("node"), "n_shingles").distinct(), "node")
    texts = docs.join(near.toDF("id", "near", "n_shingles"), "id")
    same = signed.where("id is not null").join(first.select("set_print", "first"), "set_print")
    links = _confirmed(texts, words, percent).union(same.where("id <> first").select("id", "first"))
    groups = connected_components(links)
    component = F.coalesce("component", "id")
    return signed.join(groups, signed["id"] == groups["node"], "left").select(
        signed["id"].alias(id_col),
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **how) -> DataFrame:
    """`docs` with one document of each near-duplicate class, the one with the smallest id.

    All columns and the kept rows' values stay as they are. `how` goes to near_duplicate_groups.
    """
    groups = near_duplicate_groups(docs, id_col, text_col, **how)
    gone = groups.where("not kept").select(F.col(id_col).alias("_gone")).distinct()
    return docs.join(gone, docs[id_col] == gone["_gone"], "left_anti")
