import hashlib
import random

import numpy as np

from homestat.llm import repeated_bytes as module
from homestat.llm.repeated_bytes import repeated_bytes

SCHEMA = "doc_id long, text string, id string, start int, copy int"  # the last three clash with names inside
LENGTH = 100


def brute_force(texts):
    """Every string of every text in order, looked up among all before it."""
    seen, out = set(), []
    for text in texts:
        data, gone = (text or "").encode(), bytearray(len((text or "").encode()))
        for at in range(len(data) - LENGTH + 1):
            string = data[at : at + LENGTH]
            if string in seen:
                gone[at : at + LENGTH] = b"x" * LENGTH
            seen.add(string)
        spans, kept = sum(map(bool, bytes(gone).split(b"\0"))), bytes(c for c, g in zip(data, gone, strict=True) if not g)
        out.append((len(data), gone.count(b"x"), spans, hashlib.sha256(kept).hexdigest()))
    return out


def results(spark, rows):
    found = repeated_bytes(spark.createDataFrame([(*row, "x", 0, 0) for row in rows], SCHEMA)).collect()
    return [(r.doc_id, r.n_bytes, r.n_removed, len(r.spans), r.kept_sha256) for r in found]


def made_up_texts():
    draw = random.Random(6)
    words = ["".join(draw.choices("abcdeéñ日", k=draw.randint(1, 9))) for _ in range(500)]

    def prose(n):
        return " ".join(draw.choices(words, k=n))

    shared = [prose(n) for n in (14, 17, 20, 40, 150)]
    texts = [None, "", "short", "a" * 350, "a" * 99, "a" * 100, "ab" * 120, shared[4], shared[4], shared[4][:-1]]
    for _ in range(150):
        parts = [prose(draw.randint(0, 30)), draw.choice(shared), prose(draw.randint(0, 5)), draw.choice(shared)]
        text = draw.choice([" ", "", "\n"]).join(parts)
        at = draw.randrange(len(text))
        texts.append(draw.choice([text, text[:at] + "?" + text[at + 1 :], text[at:]]))
    return texts


def test_equals_brute_force(spark):
    texts = made_up_texts()
    got = {row[0]: row[1:] for row in results(spark, [(3 * i, text) for i, text in enumerate(texts)])}
    assert [got[3 * i] for i in range(len(texts))] == brute_force(texts)


def test_rows_that_repeat_an_id(spark):
    one, two = "x y z " * 2 + "0123456789" * 12, "0123456789" * 11
    got = results(spark, [(1, one), (1, one), (1, two), (None, two), (None, None)])
    assert len(got) == 5 and sorted({row[0] for row in got}, key=str) == [1, None]
    ones = [row for row in got if row[1] == len(one)]
    assert ones[0] == ones[1] and ones[0][2] == 120  # the row without an id comes first


def test_long_texts_are_ranked_slice_by_slice(monkeypatch):
    data = np.random.default_rng(1).integers(97, 100, 3000).astype(np.uint8)
    data[2000:2600] = data[100:700]
    monkeypatch.setattr(module, "SLICE", 256)
    rows = [np.concatenate(part) for part in zip(*module.anchored_rows(data, LENGTH), strict=True)]
    covered = np.concatenate([np.arange(low, high + 1) for low, high in zip(rows[1], rows[2], strict=True)])
    assert covered.tolist() == list(range(len(data) - LENGTH + 1))
    common = dict(zip(rows[0].tolist(), rows[3].tolist(), strict=True))
    assert [common[a] for a in common if a + 1900 in common and 200 < a < 600] == [common[a + 1900] for a in common if a + 1900 in common and 200 < a < 600]


def test_an_empty_table_gives_an_empty_result(spark):
    assert results(spark, []) == []
