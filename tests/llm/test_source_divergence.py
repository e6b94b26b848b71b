import random

import duckdb

from homestat.llm import source_divergence
from homestat.llm.reference_sql import SOURCE_DIVERGENCES
from homestat.llm.source_divergence import source_divergences

SCHEMA = "doc_id long, text string, lang string, source string, docs long, stripe string"  # last two clash with names inside


def made_up_rows():
    draw, rows = random.Random(3), []
    words = ["Über", "über", "the", "The", "of-the", "x", "naïve", "日本語", "don't", "A1b2", "İ", "so it"]
    for i in range(400):
        lang, source = draw.choice(["de", "en", None, ""]), draw.choice(["a", "b", "B", None, "é"])
        text = " ".join(draw.choices(words, k=draw.randint(0, 12)))
        rows.append((i, draw.choice([text, text, text, None]), lang, source, 1, "x"))
    # A language with one source, one with a source that has no terms, and one without kept terms.
    rows += [(500, "only once", "fr", "a", 1, "x"), (501, None, "it", "a", 1, "x"), (502, "12 34", "it", "b", 1, "x")]
    rows += [(600, "the " * 40, "en", "long", 1, "x")] * 3
    return rows


def compared(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    documents = docs.toPandas()
    want = duckdb.query_df(documents, "documents", SOURCE_DIVERGENCES).fetchall()
    return sorted(map(tuple, source_divergences(docs).collect())), sorted(want)


def test_equals_sql_on_odd_rows(spark):
    got, want = compared(spark, made_up_rows())
    assert got == want
    assert {r[2] for r in got} == {"pair", "term"}


def test_stripes_that_leave_early_add_up(spark, monkeypatch):
    rows = [("en", "a", b"One two two " * 5), ("en", "b", b"two"), ("de", "a", b""), ("en", "a", b"one")]
    batch = source_divergence.pd.DataFrame(rows, columns=["lang", "source", "text"])

    def totals():
        out = source_divergence.pd.concat(source_divergence._fold(iter([batch, batch]))).fillna({"term": ""})
        return out.groupby(["lang", "term", "source"])[["docs", "n"]].sum().to_dict("index")

    whole = totals()
    monkeypatch.setattr(source_divergence, "HELD_TERMS", 1)
    monkeypatch.setattr(source_divergence, "SLICE", 4)
    assert totals() == whole
    assert whole["en", "two", "a"] == {"docs": 2, "n": 20}


def test_shares_are_exact_beyond_doubles():
    count, total = 8_999_999_999_999_998, 8_999_999_999_999_999
    assert source_divergence.billionths(count, total) == 10**9 * count // total


def test_an_empty_table_gives_an_empty_result(spark):
    assert source_divergences(spark.createDataFrame([], SCHEMA)).collect() == []
