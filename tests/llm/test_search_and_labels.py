"""Decontamination, neighbours, languages, quality and URL rules on small made-up tables."""

import numpy as np
import pyarrow as pa
import pytest

from flowcube.llm import decontamination, language, neighbours, quality, url_rules
from tests.llm.corpus import documents, sentence


def test_items_are_found_inside_long_documents(spark):
    items = [sentence(("item", i), 8 + 3 * i) for i in range(16)]
    texts = [f"{sentence(i, 3000)} {item} {sentence(-i, 500)}" for i, item in enumerate(items)]
    half = " ".join(items[15].split()[:25])
    texts += [items[3].upper(), half, sentence("clean", 2000), "", None, (None, items[0]), (1, texts[1])]
    table = spark.createDataFrame([*enumerate(items), (90, None), (91, ""), (92, "a b")], "item_id int, text string")
    docs = documents(spark, texts)
    got = sorted((-1 if r.doc_id is None else r.doc_id, r.item_id) for r in decontamination.find_items(docs, table).collect())
    assert got == sorted([(i, i) for i in range(16)] + [(16, 3), (-1, 0), (1, 1)])
    assert decontamination.find_items(docs, table.limit(0)).count() == 0
    assert decontamination.find_items(docs.limit(0), table).count() == 0


def test_short_items_are_found_as_a_plain_search_finds_them(spark):
    draw = np.random.default_rng(5)
    texts = [" ".join(draw.choice(list("abcdefgh"), n)) for n in (0, 1, 2, 3, 4, 5, 9, 30, 200, 3000)] + [None, "A  B\nC"]
    items = [" ".join(draw.choice(list("abcdefgh"), n)) for n in (1, 2, 2, 3, 3, 3, 4, 4, 4, 4)] + ["a b c", "a b c", "C"]
    expected = {
        (d, i) for d, text in enumerate(texts) for i, item in enumerate(items)
        if f" {item.lower()} " in f" {' '.join((text or '').lower().split())} "
    }
    docs, table = documents(spark, texts), spark.createDataFrame([*enumerate(items)], "item_id int, text string")
    got = decontamination.find_items(docs, table).collect()
    assert len(got) == len(expected) and {(r.doc_id, r.item_id) for r in got} == expected
    assert {r.containment for r in got} == {1.0}
    whole = decontamination.find_items(docs, table, short_inside=False).collect()
    assert {(r.doc_id, r.item_id) for r in whole} == {
        (d, i) for d, i in expected if texts[d].lower().split() == items[i].lower().split()}


def test_the_index_of_a_few_items_is_small():
    index = decontamination.ItemIndex(pa.array([sentence(("item", i), 8 + 3 * i) for i in range(16)]))
    assert sum(part.nbytes for parts in index.classes.values() for part in parts) < 1 << 20


def test_more_items_than_one_pass_takes(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "ITEMS_PER_PASS", 3)
    items = [sentence(("item", i), 20) for i in range(10)]
    table = spark.createDataFrame([*enumerate(items)], "item_id int, text string")
    got = decontamination.find_items(documents(spark, items), table).collect()
    assert sorted((r.doc_id, r.item_id, r.containment) for r in got) == [(i, i, 1.0) for i in range(10)]


def test_neighbours_recall_ties_and_odd_vectors(spark):
    draw = np.random.default_rng(0)
    vectors = draw.normal(size=(1500, 16))
    vectors[100:130] = vectors[0]  # more equal vectors than answers
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2050, [0.0] * 16), (2100, [float("nan")] * 16), (2150, [None] * 16), (2200, [1.0]), (None, [1.0] * 16)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = neighbours.nearest_neighbours(table, "vec_id % 50 = 0").toPandas().sort_values(["query_id", "rank"])
    exact = np.array([r.embedding for r in table.where("vec_id < 1500").orderBy("vec_id").collect()], float)
    exact /= np.linalg.norm(exact, axis=1, keepdims=True)
    hits = 0
    for query, found in got.groupby("query_id"):
        cosines = exact @ exact[query]
        best = [i for i in np.lexsort((np.arange(1500), -cosines.round(9))) if i != query][:5]
        hits += len({*best} & {*found.vec_id})
        assert np.allclose(found.score, cosines[found.vec_id])
        assert found["rank"].tolist() == [1, 2, 3, 4, 5]
    assert got.query_id.nunique() == 30 and hits >= 0.9 * 150
    assert got[got.query_id == 0].vec_id.tolist() == [100, 101, 102, 103, 104]
    assert neighbours.nearest_neighbours(table.limit(0), "true").count() == 0
    few = neighbours.nearest_neighbours(table.where("vec_id in (1, 2, 3)"), "vec_id = 1").collect()
    assert sorted(r.vec_id for r in few) == [2, 3]


def test_every_code_within_the_radius_is_retrieved():
    codes = np.random.default_rng(1).integers(0, 1 << 16, (3000, 8)).astype(np.uint16)
    apart = np.bitwise_count(codes ^ codes[7]).sum(axis=1)
    for radius in (0, 40, 55):
        assert neighbours.SubstringIndex(codes).within(codes[7], radius).tolist() == np.flatnonzero(apart <= radius).tolist()


def test_language_of_held_out_texts(spark):
    # Made-up "languages" with letters of their own frequency.
    draw = np.random.default_rng(2)
    letters = {"aa": "abcde ", "bb": "cdefghé ", "cc": "xyzab "}
    rows = [(lang, "".join(draw.choice([*chars], 80))) for lang, chars in letters.items() for _ in range(40)]
    table = spark.createDataFrame(rows + [(None, "abc"), ("aa", None)], "lang string, text string")
    prototypes = language.learn_prototypes(table, "text", "lang", dimensions=512)
    fresh = [(lang, "".join(draw.choice([*chars], 60)).upper()) for lang, chars in letters.items() for _ in range(20)]
    odd = [("und", None), ("und", ""), ("und", "12 .!?"), ("cc", "z")]
    docs = spark.createDataFrame(fresh + odd, "doc_id string, text string")
    got = language.predict_language(docs, prototypes).collect()
    assert sum(r.doc_id == r.lang_pred for r in got) >= 62
    assert all(r.doc_id == r.lang_pred for r in got if "und" in r) and all(0 <= r.score <= 1 for r in got)
    assert {r.lang_pred for r in language.predict_language(docs, {}).collect()} == {"und"}


def test_quality_of_held_out_documents(spark):
    good, bad = [sentence(i, 60) for i in range(400)], [sentence(-i, 30).upper().replace(" ", "$$ ") for i in range(1, 200)]
    toxic = [sentence(("t", i), 40) + " nasty" * 3 for i in range(200)]
    docs = documents(spark, [*good, *bad, *toxic, "", None, (None, "text")])
    truth = [(i, int(not 400 <= i < 599), int(i >= 599)) for i in range(799)]
    labels = spark.createDataFrame([t for t in truth if t[0] % 3] + [(None, 1, 1), (0, None, None)], "doc_id long, quality int, toxic int")
    got = quality.score_quality(docs, labels).toPandas()
    assert len(got) == 802 and got.score.between(0, 1).all()
    held_out = got[(got.doc_id % 3 == 0) & (got.doc_id < 799)]
    assert (held_out.accepted == (held_out.doc_id < 400)).mean() > 0.95
    assert quality.score_quality(docs, labels.limit(0)).toPandas().accepted.all()
    assert quality.score_quality(docs.limit(0), labels).count() == 0


def test_quality_learns_from_all_unlabelled_documents(spark):
    # Made-up texts: toxic ones come from a source of their own, and the unlabelled ones use another word.
    rows = [(i, sentence(i, 12) + (" nasty" if i % 3 == 0 else ""), "ab"[i % 3 == 0]) for i in range(400)]
    rows += [(i, sentence(i, 12) + (" vile" if i % 3 == 0 else ""), "ab"[i % 3 == 0]) for i in range(400, 12_400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    docs = docs.selectExpr("doc_id", "text", "'en' as lang", "source", "100L as n_chars")
    labels = spark.range(400).selectExpr("id as doc_id", "1 as quality", "int(id % 3 = 0) as toxic")
    counted = []

    def count(docs, models, *more, inner=quality.count_surest):
        counted.append(inner(docs, models, *more))
        return counted[-1]

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(quality, "count_surest", count)
        model = quality.learn_quality(docs, labels)[1]
    word = quality.word_features(np.frombuffer(b"vile", np.uint8), np.array([0, 4])).value[0]
    assert model.views[0][word] < 0
    # The page view labels 40 % of the 12,000 others at last, a third of them as toxic.
    assert counted[-1]["harmless"][0, 0, word] == pytest.approx(1600, rel=0.05)


def test_url_rules(spark):
    rules = spark.createDataFrame(url_rules.CRAWL_RULES, "host string, path string, verdict string")
    urls = {
        "https://a.example.org/es/1?x#y": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "HTTP://EXAMPLE.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org": ("example.org", "", None, "allow"),
        "http://x.com/de/?q=://b.org/": ("x.com", "/de/", "com/de/", "block"),
        "http://x.com/de": ("x.com", "/de", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([*enumerate(urls), (0, [*urls][0])], "page_id long, url string")
    got = sorted(tuple(r) for r in url_rules.judge_urls(pages, rules).collect())
    want = [(i, *v) for i, v in enumerate(urls.values())]
    assert got == sorted([*want, want[0]])
    assert url_rules.judge_urls(pages, rules.limit(0)).where("rule is null and verdict = 'allow'").count() == len(got)


def test_longest_rule_wins_and_block_wins_ties(spark):
    rules = [("a.b", "/x", "allow"), ("b", "/x/y/z", "block"), ("c", "/", "allow"), ("c", "/", "block"), (None, "/", "block"), (r"q\E", None, "block")]
    rules = spark.createDataFrame(rules, "host string, path string, verdict string")
    pages = spark.createDataFrame([(1, "h://a.b/x/y/z"), (2, "h://a.b/x/"), (3, "h://c/"), (4, r"h://q\e"), (5, r"h://q\E")], "page_id int, url string")
    got = {r.page_id: (r.rule, r.verdict) for r in url_rules.judge_urls(pages, rules).collect()}
    assert got == {1: ("b/x/y/z", "block"), 2: ("a.b/x", "allow"), 3: ("c/", "block"), 4: (None, "allow"), 5: (None, "allow")}
