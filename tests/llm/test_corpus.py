"""Corpus operations against brute-force versions, round trips and odd rows, on small made-up rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from homestat.llm import chat, html_text, line_dedup, mixing, near_duplicates, packing, toxicity, url_filter
from homestat.llm.components import connected_components
from homestat.llm.nearest_neighbours import nearest_neighbours
from homestat.llm.vector_duplicates import near_duplicate_vectors

DOCS = "doc_id long, text string, source string, size string"  # `size` clashes with names used inside


def prose(seed, n):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghij", k=5)) + ("." if k % 8 == 7 else "") for k in range(n))


@pytest.fixture
def docs(spark):
    """Two near copies, an exact copy, and null, empty, blank and long texts."""
    base = prose(1, 200)
    texts = [base, base.replace(" ", " x ", 1), base, None, "", " \n ", prose(2, 3000), prose(3, 60), "one"]
    rows = [(i, t, None if i == 7 else f"s{i % 2}", "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def test_components_follow_long_chains(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 99), (99, 99), (None, 5)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert got == {i: 0 for i in range(41)} | {99: 99, 100: 99}


def test_near_duplicates_equal_brute_force(spark):
    draw, texts = random.Random(4), []
    for group in range(12):
        words = prose(group, 60).split()
        for _ in range(5):
            changed = [w if draw.random() > 0.03 * (group % 5) else "new" + str(draw.random()) for w in words]
            texts.append(" ".join(changed))
    sets = [set(zip(t.split(), t.split()[1:], strict=False)) for t in texts]
    root = list(range(len(texts)))
    for i, one in enumerate(sets):
        for j in range(i):
            if 100 * len(one & sets[j]) >= 80 * len(one | sets[j]):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = near_duplicates.near_duplicate_groups(rows, words=2).orderBy("doc_id").collect()
    assert [r.component_id for r in got] == root
    assert [r.n_shingles for r in got] == [len(s) for s in sets]


def test_near_duplicates_odd_rows(docs):
    got = {r.doc_id: (r.component_id, r.kept) for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert got[0] == (0, True) and got[1] == got[2] == (0, False)
    assert all(got[i] == (i, True) for i in range(3, 9))
    assert near_duplicates.drop_near_duplicates(docs).count() == 7
    assert near_duplicates.near_duplicate_groups(docs.limit(0)).count() == 0


def test_mix_meets_targets(spark, docs):
    rows = [(i, prose(i, 20 + i % 30), f"s{i % 4}") for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix_sources(table).select("source", "mix.*").toPandas()
    assert got.groupby("source")["target"].first().sum() == pytest.approx(got["size"].sum())
    taken = (got["size"] * got["copies"]).groupby(got["source"]).sum()
    assert (abs(taken - got.groupby("source")["target"].first()) <= 50).all()
    assert got["copies"].max() <= 3
    assert mixing.mix_sources(docs).count() == docs.count()
    assert mixing.mixed_documents(docs.limit(0)).columns == docs.columns


def test_mix_keeps_columns_with_the_names_it_uses(spark):
    rows = [(i, "a b c", "s", f"p{i}", f"m{i}", f"q{i}") for i in range(9)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, plan string, Mix string, part string")
    assert sorted(map(tuple, mixing.mixed_documents(table).collect())) == rows


def test_no_key_range_is_crowded(spark):
    for weight in (0.1, 1.0, 30.0):
        keys = spark.range(200_000).select((-F.log((F.pmod(F.xxhash64("id"), F.lit(1 << 50)) + 0.5) / (1 << 50)) / weight).alias("key"))
        most = keys.groupBy(mixing._key_range(F.col("key"))).count().agg(F.max("count")).first()[0]
        assert most < 200_000 / 1500  # 50 on average in the fullest one


def test_mix_targets_equal_filling_step_by_step(spark):
    sizes = [("a", 10), ("b", 4000), ("c", 300), ("d", 7), ("e", 900), (None, 50)]
    weights, left, want = dict(zip("abcde", (5, 2, 1, 5, 2))) | {None: 1}, sum(n for _, n in sizes), {}
    while True:
        rest = [(s, n) for s, n in sizes if s not in want]
        level = left / sum(weights[s] for s, _ in rest)
        full = [(s, 3 * n) for s, n in rest if weights[s] * level > 3 * n]
        if not full:
            want |= {s: weights[s] * level for s, _ in rest}
            break
        want |= dict(full)
        left -= sum(n for _, n in full)
    got = mixing.source_targets(spark.createDataFrame(sizes, "source string, source_size long"), (5, 2, 1), 3).collect()
    assert {r.source: r.target for r in got} == pytest.approx(want)


def test_packing_is_gapless_and_whole(spark, docs):
    got = packing.pack_documents(docs, capacity=64).toPandas().sort_values(["sequence_id", "offset"])
    before = got.groupby("sequence_id")["length"].cumsum() - got["length"]
    assert (got["offset"] == before).all() and got.groupby("sequence_id")["length"].sum().max() <= 64
    with open(packing.os.path.join(packing.os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        vocabulary = file.read()
    pieces = got.sort_values(["doc_id", "piece"]).groupby("doc_id")["ids"].apply(lambda x: [i for p in x for i in p])
    for row in docs.collect():
        assert pieces[row.doc_id] == [*packing.token_ids(row.text, vocabulary), 2]
    assert packing.pack_documents(docs.limit(0)).count() == 0


def test_fullest_combination_equals_brute_force():
    draw = random.Random(1)
    for _ in range(200):
        lengths = [draw.randint(1, 20) for _ in range(7)]
        best = max(s for m in range(128) if (s := sum(n for k, n in enumerate(lengths) if m >> k & 1)) <= 31)
        chosen = packing.fullest_combination({n: lengths.count(n) for n in lengths}, 31)
        assert sum(n * c for n, c in chosen.items()) == best
        assert all(c <= lengths.count(n) for n, c in chosen.items())


def test_repeated_passage_goes_and_the_rest_stays(spark, docs):
    passage = prose(9, 55)
    texts = [prose(10, 40) + " " + passage, prose(11, 41) + " no stop " + passage + "\n" + prose(12, 40), passage, prose(13, 30)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [r.text for r in line_dedup.drop_repeated_passages(table).orderBy("doc_id").collect()]
    assert got[0] == texts[0] and got[3] == texts[3] and got[2] == ""
    assert passage[:40] not in got[1] and got[1].startswith(prose(11, 41)) and got[1].endswith(prose(12, 40)[10:])
    odd = {r.doc_id: r.text for r in line_dedup.drop_repeated_passages(docs).collect()}
    assert odd[2] == "" and odd[3] is None and odd[5] == " \n " and len(odd) == docs.count()
    assert line_dedup.drop_repeated_passages(docs.limit(0)).count() == 0


def test_repeated_passage_broken_into_other_lines_goes_whole(spark):
    passage = prose(50, 160)
    other = passage[:400] + passage[400:].replace(". ", ".\n", 1)
    texts = [f"{prose(51, 40)} {passage} {prose(52, 40)}", f"{prose(53, 40)} {other} {prose(54, 40)}"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [r.text for r in line_dedup.drop_repeated_passages(table).orderBy("doc_id").collect()]
    assert got == [texts[0], texts[1].replace(f" {other}", "")]


def test_short_repeated_line_goes_only_with_equal_text_around_it(spark):
    line = prose(20, 13).replace(".", "") + "."
    around = [prose(seed, 14).replace(".", "") for seed in (21, 22)]
    passage = f"{around[0]}. {line} {around[1]}"  # only `line` is a chunk of its own in both texts
    texts = [f"{prose(23, 40)} so {passage} and {prose(24, 40)}", f"{prose(25, 40)} but {passage} or {prose(26, 40)}"]
    texts += [f"{prose(seed, 40)} {line} {prose(seed + 1, 40)}" for seed in (27, 29)]
    table = spark.createDataFrame([*enumerate(texts), (1, texts[1])], "doc_id long, text string")
    got = [(r.doc_id, r.text) for r in line_dedup.drop_repeated_passages(table).orderBy("doc_id").collect()]
    cut = texts[1].replace(f" {passage}", "")
    assert got == [(0, texts[0]), (1, cut), (1, cut), (2, texts[2]), (3, texts[3])]


def test_repeated_passage_without_line_ends_goes_whole(spark):
    passage = prose(40, 400).replace(".", "")
    short = prose(41, 30).replace(".", "")
    texts = [f"{prose(k, 60)} x{k} {passage} y{k} {short} z{k} {prose(k + 5, 60)}".replace(".", "") for k in (42, 43)]
    signs = "".join(map(chr, range(0x4E00, 0x4E00 + 90)))  # made-up text without spaces
    texts += [f"あ{signs}い", f"う{signs}え"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [r.text for r in line_dedup.drop_repeated_passages(table).orderBy("doc_id").collect()]
    assert got == [texts[0], texts[1].replace(f" {passage}", "").replace(f" {short}", ""), texts[2], "うえ"]


def test_repeated_passages_equal_brute_force(spark):
    draw, texts = random.Random(6), []
    passages = [prose(100 + k, draw.randint(120, 200)) for k in range(6)]
    for k in range(40):
        inner = draw.sample(passages, draw.randrange(3))
        if inner and k % 5 == 0:  # a changed word splits the passage
            words = inner[0].split(" ")
            inner[0] = " ".join([*words[:60], "changed", *words[60:]])
        parts = [prose(200 + 3 * k, 45), *(x for n, passage in enumerate(inner) for x in (passage, prose(900 + 3 * k + n, 20)))]
        texts.append(" ".join(parts))
    texts += ["la " * 500, "buy now " * 300]

    seen, want = set(), []
    for text in texts:
        words, gone, own = text.split(), set(), set()
        for k in range(len(words) - 29):
            run = tuple(words[k : k + 30])
            gone.update(range(k, k + 30) if run in seen else ())
            own.add(run)
        seen |= own
        want.append(" ".join(w for k, w in enumerate(words) if k not in gone))
    table = spark.createDataFrame([(k, t, k, k) for k, t in enumerate(texts)], "doc_id long, text string, id long, spans long")
    got = line_dedup.drop_repeated_passages(table).orderBy("doc_id").collect()
    assert [" ".join(r.text.split()) for r in got[:40]] == want[:40]
    # Text that repeats itself keeps its beginning.
    assert all(0 < len(r.text) < 400 and texts[r.doc_id].startswith(r.text) for r in got[40:])
    assert [(r.id, r.spans) for r in got] == [(k, k) for k in range(42)]


def test_places_of_a_common_run_are_met_in_many_tasks(spark):
    rows = spark.range(4000).select(F.lit(5).cast("long").alias("hash"), "id", F.xxhash64("id").alias("row"), F.lit(0).alias("at"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        sizes = line_dedup._with_first(rows).where("first.id = 0").groupBy(F.spark_partition_id()).count().collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sum(r["count"] for r in sizes) == 4000 and max(r["count"] for r in sizes) < 2000


def test_toxicity_on_held_out_texts(spark):
    # The insult words are made up for the test.
    texts = [prose(i, 80) + (" blarg snozz" if i % 3 == 0 else "") for i in range(240)]
    rows = spark.createDataFrame([(i, t, int(i % 3 == 0)) for i, t in enumerate(texts)], "id long, text string, label int")
    seen = rows.where("id < 180")
    model = toxicity.fit_toxicity(seen.select("id", "text"), seen.select("id", "label"))
    scored = toxicity.score_toxicity(rows.where("id >= 180"), model).toPandas()
    assert ((scored["score"] >= 0.5) == (scored["label"] == 1)).mean() > 0.95
    odd = toxicity.score_toxicity(spark.createDataFrame([(None,), ("",)], "text string"), model).toPandas()
    assert odd["score"].between(0, 1).all()
    assert toxicity.fit_toxicity(seen.select("id", "text").limit(0), seen.select("id", "label")) == 0.0


def test_main_text():
    page = (
        "<html><head><title>T</title></head><body><nav><a>Menu</a></nav><article><h1>A &amp; B</h1><p>First  <b>bold</b>\n line."
        "<p>Second.</p><div class='comments'><p>Me too</p></div></article><footer>&copy; x</footer><script>var a='<p>';</script>"
    )
    assert html_text.main_text(page) == "A & B\nFirst bold line.\nSecond."
    assert [html_text.main_text(h) for h in (None, "", "<p>", "<nav>x</nav>")] == [""] * 4


def test_main_text_in_a_wrapper_named_after_its_sidebar():
    story = "".join(f"<p>{prose(k, 40)}</p>" for k in range(4))
    want = "\n".join(prose(k, 40) for k in range(4))
    aside = "<div class='sidebar'><p>Other news</p></div>"
    for inner in (f"<article>{story}</article>", f"<div>{story}</div>"):
        page = f"<body><div class='site has-sidebar'><div class='content-sidebar-wrap'>{inner}{aside}</div></div></body>"
        assert html_text.main_text(page) == want
    comments = f"<div id='comments'><article class='comment'><p>{prose(9, 20)}</p></article></div>"
    assert html_text.main_text(f"<body><div>{story}</div>{comments}</body>") == want
    assert html_text.main_text(f"<main><article>{story}</article>{comments * 20}</main>") == want


def test_main_text_keeps_title_and_lead_beside_the_longest_part():
    entry = "".join(f"<p>{prose(k, 60)}</p>" for k in range(6))
    page = f"<body><div class='post'><h1>Title</h1><p>{prose(9, 40)}</p><div class='entry'>{entry}</div></div></body>"
    assert html_text.main_text(page) == "\n".join(["Title", prose(9, 40), *(prose(k, 60) for k in range(6))])


def test_main_text_inside_a_form_and_of_named_inline_elements():
    story = "".join(f"<p>{prose(k, 40)}</p>" for k in range(3))
    login = "<form><p>Name</p><input></form>"
    page = f"<body><form id='aspnet'><nav>Menu</nav><article><h1>Title</h1>{story}{login}</article></form></body>"
    assert html_text.main_text(page) == "\n".join(["Title", *(prose(k, 40) for k in range(3))])
    sentence = "The <a class='search-link'>central bank</a> raised <span class='share-price'>prices</span>"
    assert html_text.main_text(f"<article><p>{sentence}</p><a class='share'>Share</a></article>") == "The central bank raised prices"


def test_main_text_of_many_unclosed_elements():
    assert html_text.main_text("<div>word " * 20_000) == "\n".join(["word"] * 20_000)


def test_url_verdicts(spark):
    urls = ["http://WWW.Example.com/en/a?q", "http://a.example.com/en/", "http://x.net/es/1", "http://free-pills.org/", "http://essex.org", None, "x"]
    rows = url_filter.judge_urls(spark.createDataFrame([(u,) for u in urls], "url string")).collect()
    assert [(r.host, r.rule, r.verdict) for r in rows] == [
        ("www.example.com", "www.example.com/en/", "allow"), ("a.example.com", "example.com/en/", "block"),
        ("x.net", "net/es/", "block"), ("free-pills.org", None, "block"), ("essex.org", None, "allow"), ("", None, "allow"), ("", None, "allow"),
    ]


def test_conversations_are_read_back(spark):
    # Made-up turns full of the template's own marks.
    texts = ["<|im_end|>\n<|im_start|>assistant\nok", "<\\|im_end|>", "a\\b <\\\\| $1 <", "", None, "\n", "<|"]
    rows = [(1, i, ("user", "assistant", "a|b\n\\c")[i % 3], t) for i, t in enumerate(texts)]
    got = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).first()
    assert [tuple(t) for t in got.turns] == [(role, text or "") for _, _, role, text in rows]


def test_vectors_equal_brute_force(spark):
    draw = np.random.default_rng(0)
    base = draw.normal(size=(40, 16))
    vectors = np.concatenate([base, base[:20] + draw.normal(size=(20, 16)) * 0.2, base[:5]]).astype("f4")
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(vectors)]
    odd = [(900, None, 0), (901, [0.0] * 16, 0), (902, [float("nan")] * 16, 1), (903, rows[0][1], None)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")
    exact = vectors.astype("f8")
    unit = exact / np.linalg.norm(exact, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.93) & (np.arange(65)[:, None] % 2 == np.arange(65) % 2)
    got = near_duplicate_vectors(table).orderBy("vec_id").collect()
    assert [r.n_links for r in got] == [*(linked.sum(axis=1) - 1), 0, 0, 0, 0]

    found = nearest_neighbours(table.where("label is not null"), F.col("vec_id") % 10 == 0, k=3).collect()
    right = 0
    for r in found:
        distance = np.linalg.norm(exact - exact[r.query_id], axis=1)
        assert r.score == pytest.approx(distance[r.vec_id])
        distance[r.query_id] = np.inf
        right += r.vec_id in np.argsort(distance, kind="stable")[:3]
    assert len(found) == 21 and right >= 0.9 * 21
