"""Toxicity scores from a bidirectional gated recurrent network with attention pooling.

The network reads windows of words. A word's inputs are what the labelled texts say about the
word (how much likelier it stands in a toxic text), the same averaged over words that share its
letter triples, so misspelt and inflected forms count too. It is trained in numpy on a bounded
sample, and then scores every window of every text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from homestat.llm.hashing import byte_sums, span_hashes

WINDOW, STRIDE, HIDDEN = 80, 64, 8
TRIPLES, INPUTS = 1 << 14, 3
#: Labelled rows, and characters in them, that the model may be fitted on.
FIT_ROWS, FIT_CHARS = 6000, 40_000_000
#: Pseudo-documents of the average label that a word's documents are weighed against.
PRIOR_DOCS = 8.0
#: Labelled texts that a word must stand in to count as known.
MIN_DOCS = 6

_LETTER = np.array([bytes([b]).isalnum() or b >= 128 for b in range(256)])


def _words(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each lower-cased word, the triples of all its letters, and where each word's begin."""
    data = np.frombuffer(b" " + (text or "").lower().encode("utf-8", "replace") + b" ", np.uint8)
    letter = _LETTER[data]
    edges = np.flatnonzero(letter[1:] != letter[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    codes = np.where(letter, data, 0).astype(np.uint32)
    around = codes[:-2] * np.uint32(40503) + codes[1:-1] * np.uint32(2654435) + codes[2:] * np.uint32(97)
    triples = around[letter[1:-1]] & np.uint32(TRIPLES - 1)
    first = np.concatenate([[0], np.cumsum(ends - starts)[:-1]]) if len(starts) else starts
    return span_hashes(byte_sums(data), starts, ends), triples, first


class Lexicon:
    """Evidence for the label in words and letter triples, from labelled texts.

    The words of one text at a time are in memory, and of the others only which words they have.
    """

    def __init__(self, texts: list[str], labels: np.ndarray):
        sets = [np.unique(_words(t)[0]) for t in texts]
        owner = np.repeat(labels, [len(s) for s in sets])
        known, inverse = np.unique(np.concatenate(sets), return_inverse=True)
        del sets
        toxic = np.bincount(inverse, owner, len(known))
        total = np.bincount(inverse, minlength=len(known))
        del inverse, owner
        often = total >= MIN_DOCS
        self.share = min(max(float(labels.mean()), 0.01), 0.99)
        self.known, self.toxic, self.total = known[often], toxic[often], total[often]
        #: A toxic or clean text does not count as evidence about its own words while fitting.
        self.evidence = {
            None: self._evidence(self.toxic, self.total),
            1: self._evidence(self.toxic - 1, self.total - 1),
            0: self._evidence(self.toxic, self.total - 1),
        }
        values, counts = np.zeros(TRIPLES), np.full(TRIPLES, 4.0)
        done = np.zeros(len(self.known), bool)
        for words, triples, first in map(_words, texts):
            place, ok = self._place(words)
            new = np.flatnonzero(ok & ~done[place])
            new = new[np.unique(place[new], return_index=True)[1]]
            done[place[new]] = True
            lengths = np.diff(np.append(first, len(triples)))
            for k in new:
                own = np.unique(triples[first[k] : first[k] + lengths[k]])
                values[own] += self.evidence[None][place[k]]
                counts[own] += 1
        self.triples = (values / counts).astype("f4")

    def _evidence(self, toxic: np.ndarray, total: np.ndarray) -> np.ndarray:
        share, prior = self.share, PRIOR_DOCS
        odds = (np.maximum(toxic, 0) + prior * share) / (np.maximum(total - toxic, 0) + prior * (1 - share))
        return (np.log(odds * (1 - share) / share)).astype("f4")

    def _place(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        place = np.minimum(np.searchsorted(self.known, words), max(len(self.known) - 1, 0))
        return place, self.known[place] == words if len(self.known) else np.zeros(len(words), bool)

    def inputs(self, text: str | None, label: int | None = None) -> np.ndarray:
        """A row of INPUTS numbers for each word; `label` is that of a text the model is fitted on."""
        words, triples, first = _words(text)
        out = np.ones((len(words), INPUTS), "f4")
        if len(words):
            place, ok = self._place(words)
            out[:, 0] = np.where(ok, self.evidence[label][place], 0) if len(self.known) else 0
            out[:, 1] = ok
            lengths = np.diff(np.append(first, len(triples)))
            out[:, 2] = np.add.reduceat(self.triples[triples], first) / lengths
        return out


def windows(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(steps, windows, inputs) of all overlapping windows, their masks and which text each is of."""
    starts = [range(0, max(len(x) - WINDOW + STRIDE, 1), STRIDE) for x in rows]
    owner = np.repeat(np.arange(len(rows)), [len(s) for s in starts])
    out = np.zeros((len(owner), WINDOW, INPUTS), "f4")
    mask = np.zeros((len(owner), WINDOW), "f4")
    for k, (i, start) in enumerate((i, s) for i, own in enumerate(starts) for s in own):
        part = rows[i][start : start + WINDOW]
        out[k, : len(part)] = part
        mask[k, : len(part)] = 1
    return out.transpose(1, 0, 2), mask.T[:, :, None], owner


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return np.tanh(x * np.float32(0.5)) * np.float32(0.5) + np.float32(0.5)


class Network:
    """Two gated recurrent layers, one per direction, attention over their states, one logit."""

    def __init__(self, seed: int = 5):
        draw = np.random.default_rng(seed)
        weights = lambda *shape: draw.normal(0, 1 / np.sqrt(shape[0]), shape).astype("f4")
        h = HIDDEN
        self.w = {f"{name}{way}": value for way in "fb" for name, value in (
            ("in", weights(INPUTS, 3 * h)), ("rec", weights(h, 3 * h)), ("bias", np.zeros(3 * h, "f4")))}
        self.w |= {"att": weights(2 * h, h), "query": weights(h, 1), "out": weights(2 * h, 1), "base": np.zeros(1, "f4")}

    def _run(self, x: np.ndarray, mask: np.ndarray, way: str, keep: list | None) -> np.ndarray:
        h, state = HIDDEN, np.zeros((x.shape[1], HIDDEN), "f4")
        given = x @ self.w["in" + way] + self.w["bias" + way]
        states = np.empty((*x.shape[:2], h), "f4")
        recurrent = self.w["rec" + way]
        for t in range(len(x)) if way == "f" else reversed(range(len(x))):
            own = state @ recurrent
            gates = _sigmoid(given[t, :, : 2 * h] + own[:, : 2 * h])
            update, reset = gates[:, :h] * mask[t], gates[:, h:]
            new = np.tanh(given[t, :, 2 * h :] + reset * own[:, 2 * h :])
            if keep is not None:
                keep.append((t, state, gates[:, :h], reset, new, own[:, 2 * h :]))
            state = state + update * (new - state)
            states[t] = state
        return states

    def logits(self, x: np.ndarray, mask: np.ndarray, keep: dict | None = None) -> np.ndarray:
        steps = {way: None if keep is None else [] for way in "fb"}
        states = np.concatenate([self._run(x, mask, way, steps[way]) for way in "fb"], axis=2)
        hidden = np.tanh(states @ self.w["att"])
        score = hidden @ self.w["query"] - 30 * (1 - mask)
        share = np.exp(score - score.max(axis=0))
        share /= share.sum(axis=0)
        pooled = (share * states).sum(axis=0)
        if keep is not None:
            keep |= {"steps": steps, "states": states, "hidden": hidden, "share": share, "pooled": pooled}
        return (pooled @ self.w["out"] + self.w["base"])[:, 0]

    def gradients(self, x: np.ndarray, mask: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean log loss, for every weight, by backpropagation through time."""
        kept: dict = {}
        error = ((_sigmoid(self.logits(x, mask, kept)) - labels) / len(labels))[:, None].astype("f4")
        states, share, hidden, w = kept["states"], kept["share"], kept["hidden"], self.w
        grad = {"out": kept["pooled"].T @ error, "base": error.sum(axis=0)}
        pooled = error @ w["out"].T
        on_share = (states * pooled).sum(axis=2, keepdims=True)
        on_score = share * (on_share - (share * on_share).sum(axis=0))
        grad["query"] = np.einsum("tbh,tbo->ho", hidden, on_score)
        on_hidden = on_score * w["query"][:, 0] * (1 - hidden**2)
        grad["att"] = np.einsum("tbs,tbh->sh", states, on_hidden)
        on_states = share * pooled + on_hidden @ w["att"].T
        h = HIDDEN
        for way, part in (("f", slice(0, h)), ("b", slice(h, 2 * h))):
            carried = np.zeros((x.shape[1], h), "f4")
            total = {k: np.zeros_like(w[k + way]) for k in ("in", "rec", "bias")}
            for t, before, update, reset, new, own in reversed(kept["steps"][way]):
                carried = carried + on_states[t, :, part]
                on_update = carried * mask[t] * (new - before) * update * (1 - update)
                on_new = carried * mask[t] * update * (1 - new**2)
                on_reset = on_new * own * reset * (1 - reset)
                on_own = np.concatenate([on_update, on_reset, on_new * reset], axis=1)
                on_given = np.concatenate([on_update, on_reset, on_new], axis=1)
                total["rec"] += before.T @ on_own
                total["in"] += x[t].T @ on_given
                total["bias"] += on_given.sum(axis=0)
                carried = carried * (1 - update * mask[t]) + on_own @ w["rec" + way].T
            grad |= {k + way: v for k, v in total.items()}
        return grad


def _adam(weights: dict, gradient, steps: int, rate: float) -> None:
    first, second = ({k: np.zeros_like(v) for k, v in weights.items()} for _ in range(2))
    for step in range(1, steps + 1):
        for k, g in gradient(step).items():
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.99 * second[k] + 0.01 * g * g
            weights[k] -= (rate * first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)).astype("f4")


class ToxicityModel:
    """Lexicon, network and the weights that turn a text's window logits into its score."""

    def __init__(self, texts: list[str], labels: np.ndarray, steps: int = 300, batch: int = 64):
        self.lexicon, self.network = Lexicon(texts, labels), Network()

        def rows() -> Iterator[np.ndarray]:
            return (self.lexicon.inputs(t, int(y)) for t, y in zip(texts, labels, strict=True))

        # A text's label says what its most telling window must show.
        telling = []
        for row in rows():
            gain = np.concatenate([[0], np.cumsum(np.maximum(row[:, 0], 0))])
            starts = np.arange(0, max(len(row) - WINDOW + STRIDE, 1), STRIDE)
            best = starts[np.argmax(gain[np.minimum(starts + WINDOW, len(row))] - gain[np.minimum(starts, len(row))])]
            telling.append(row[best : best + WINDOW].copy())
        x, mask, _ = windows(telling)
        draw = np.random.default_rng(11)
        sides = [np.flatnonzero(labels == y) for y in (0, 1)]

        def gradient(_: int) -> dict[str, np.ndarray]:
            pick = np.concatenate([draw.choice(side, batch // 2) for side in sides])
            return self.network.gradients(x[:, pick], mask[:, pick], labels[pick])

        _adam(self.network.w, gradient, steps, 0.01)
        self.last = {"w": np.array([1.0, 0.0, 0.0, np.log(self.share_odds(labels))], "f4")}
        signs = self._signs(rows())

        def last_gradient(_: int) -> dict[str, np.ndarray]:
            error = _sigmoid(signs @ self.last["w"]) - labels
            return {"w": signs.T @ error / len(labels) + 1e-3 * self.last["w"]}

        _adam(self.last, last_gradient, 600, 0.03)

    @staticmethod
    def share_odds(labels: np.ndarray) -> float:
        return float(labels.mean() / (1 - labels.mean()))

    def _signs(self, rows: Iterable[np.ndarray]) -> np.ndarray:
        """Per text: the highest window logit, the sum of all windows' probabilities, their number, 1.

        About 100,000 words of the texts are taken from `rows` at a time.
        """
        out, group, size = [], [], 0
        for row in rows:
            if size > 100_000:
                out.append(self._group_signs(group))
                group, size = [], 0
            group.append(row)
            size += len(row) + WINDOW
        return np.concatenate([*out, self._group_signs(group)])

    def _group_signs(self, rows: list[np.ndarray]) -> np.ndarray:
        best, total = np.full(len(rows), -30, "f4"), np.zeros(len(rows), "f4")
        number = np.zeros(len(rows), "f4")
        x, mask, own = windows(rows)
        logits = np.concatenate([self.network.logits(x[:, k : k + 1024], mask[:, k : k + 1024]) for k in range(0, len(own), 1024)])
        np.maximum.at(best, own, logits)
        np.add.at(total, own, _sigmoid(logits))
        np.add.at(number, own, 1)
        return np.column_stack([best, np.log1p(total), np.log(number), np.ones(len(rows))]).astype("f4")

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """A score from 0 to 1 for each whole text."""
        if not len(texts):
            return np.zeros(0)
        return _sigmoid(self._signs(map(self.lexicon.inputs, texts)) @ self.last["w"]).astype(float)


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS, chars: int = FIT_CHARS) -> ToxicityModel | float:
    """A model from texts, as (id, text), and labels, as (id, label) with label 0 or 1.

    It is fitted on at most `rows` labels, drawn by a hash of the id, and on at most `chars`
    characters of their texts together; other labels are left out. With one class only, or no
    rows, the result is the share of label 1 (0 without rows), which then is every text's score.
    """
    turn = F.xxhash64(F.lit(7), "id")
    drawn = labels.toDF("id", "label").where("label in (0, 1)").orderBy(turn, "id").limit(rows)
    so_far = F.sum(F.coalesce(F.length("text"), F.lit(0))).over(Window.orderBy(turn, "id", "text"))
    sample = docs.toDF("id", "text").join(F.broadcast(drawn), "id").withColumn("so_far", so_far)
    sample = sample.where(F.col("so_far") <= chars).select("text", "label").toPandas()
    labels = sample["label"].to_numpy("f4")
    if len(sample) < 2 or labels.min() == labels.max():
        return float(labels.mean()) if len(labels) else 0.0
    return ToxicityModel(sample["text"].fillna("").tolist(), labels)


def score_toxicity(docs: DataFrame, model: ToxicityModel | float, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """`docs` with the score (0 to 1) of each row's whole text in `score_col`.

    Null texts count as empty, and empty texts get a score too. No other column is read. All rows
    and columns stay; a column named `score_col` is replaced.
    """

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            if not isinstance(model, ToxicityModel):
                yield pd.Series(np.full(len(batch), float(model)))
                continue
            parts = [model.scores(batch.iloc[at : at + 256].tolist()) for at in range(0, len(batch), 256)]
            yield pd.Series(np.concatenate(parts) if parts else np.zeros(0))

    score.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return docs.withColumn(score_col, F.pandas_udf(score, "double")(F.col(text_col)))
