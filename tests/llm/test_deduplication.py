"""Similar documents and repeated passages, against brute force on small made-up corpora."""

import random
import tracemalloc

import numpy as np

from flowcube.llm import repeats
from tests.llm.corpus import documents, sentence


def shingle_set(text, width):
    words = (text or "").translate({i: i + 32 for i in range(65, 91)}).split()
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def brute_components(texts, width, percent):
    sets, root = [shingle_set(t, width) for t in texts], list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            shared = len(sets[i] & sets[j])
            if shared and 100 * shared >= percent * len(sets[i] | sets[j]):
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    return root


def varied_corpus():
    """Chains of edits, a family with a common passage, copies, other cases, short and empty texts."""
    draw, texts = random.Random(5), []
    passage = sentence("common", 40)
    for family in range(6):
        words = sentence(family, 60).split()
        for _ in range(12):
            texts.append(" ".join(words))
            words[draw.randrange(60)] = sentence(draw.random(), 1)
    texts += [f"{passage} {sentence(('own', i), 12 + i)}" for i in range(20)]
    texts += [texts[0].upper(), texts[0], "a b", "A  b", "a", "", None, " \n", passage, passage + " end"]
    return texts


def brute_repeats(texts, window):
    words, seen = [(t or "").split() for t in texts], {}
    for w in words:
        for i in range(len(w) - window + 1):
            seen[tuple(w[i : i + window])] = seen.get(tuple(w[i : i + window]), 0) + 1
    out = []
    for w in words:
        gone = {j for i in range(len(w) - window + 1) if seen[tuple(w[i : i + window])] > 1 for j in range(i, i + window)}
        out.append((len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)))
    return out


def test_repeated_passages_equal_brute_force(spark):
    passage, other = sentence("p", 50), sentence("q", 36)
    texts = [f"{sentence(i, 20 + i)} {passage[i * 9 :]} {sentence(-i, 15)}" for i in range(8)]
    texts += [f"x {other} y {other} z", passage, passage, "word " * 90, other.upper(), "", None, sentence("only", 200)]
    docs = documents(spark, texts)
    got = [(r.n_words, r.n_removed, r.kept_text) for r in repeats.remove_repeats(docs).orderBy("doc_id").collect()]
    assert got == brute_repeats(texts, 35)
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


def test_repeated_rows_repeat_each_other(spark):
    text = sentence(4, 40)
    for ids in ((1, 1), (None, None)):
        got = repeats.remove_repeats(documents(spark, [(i, text) for i in ids])).collect()
        assert [(r.n_removed, r.kept_text) for r in got] == [(40, ""), (40, "")]


def near_copies(count, own_words):
    """A text and versions of it, each with up to eight words changed, to words of its own or to shared ones."""
    draw = random.Random(count)
    base = sentence("base", 120).split()
    texts = []
    for i in range(count):
        words = list(base)
        for _ in range(i % 9):
            at = draw.randrange(120)
            words[at] = sentence((at, i if own_words else draw.randrange(3)), 1)
        texts.append(" ".join(words))
    return texts


def test_ranges_do_not_grow_with_copies_of_a_row(spark):
    rows = [(None, 7, start, 20) for start in (0, 20, 70_000)] * 30 + [(1, 7, 5, 2)]
    found = repeats._ranges(spark.createDataFrame(rows, "id long, text_key long, start int, windows int"))
    ranges = {r.id: sorted((x >> 32, x & 0xFFFFFFFF) for x in r.ranges) for r in found.collect()}
    assert ranges == {None: [(0, 20), (20, 20), (70_000, 20)], 1: [(5, 2)]}
