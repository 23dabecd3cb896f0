"""Filter interactions against applying the filters one after another."""

import re
from itertools import permutations

import numpy as np

from flowcube.llm import filter_audit
from tests.llm.corpus import sentence

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def failed(text):
    words = WORD.findall(text)
    return {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)),
    }


def test_every_order_matches_brute_force(spark):
    long, dull = sentence("long", 220), " ".join(["so it is"] * 90)
    texts = [long, long, long, dull, dull.upper(), f"{long} $", f"{long} $", "", None, " ", "ÄÖ É漢", sentence("x", 9), "A B C" * 90]
    rows = [(i, t, None if i % 4 == 3 else f"s{i % 4 % 2}") for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(*row, "extra") for row in rows], "doc_id long, text string, source string, mask string")
    labels = [(i, i % 2, i % 3) for i in range(12)] + [(0, None, 1), (0, None, None), (None, 1, 1)]
    labels = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    good, toxic = {i for i in range(12) if i % 2 == 1}, {i for i in range(12) if i % 3 == 1} | {0}

    want = {}
    judged = {i: failed(t or "") | {"E": (t or "") in [u or "" for u in texts[:i]]} for i, t, _ in rows}
    for part in {source or "" for _, _, source in rows}:
        ids = {i for i, _, source in rows if (source or "") == part}
        removed_by = dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = set(ids)
            for step, name in enumerate(order, 1):
                fail = {i for i in ids if judged[i][name]}
                gone = left & fail
                only = {i for i in fail if sum(judged[i].values()) == 1}
                removed_by[name] += len(gone)
                left -= gone
                counts = [left, gone, fail - gone, only, gone & good, gone & toxic]
                want[part, order, step] = [*map(len, counts), name]
        for key, counts in want.items():
            if key[0] == part:
                counts[-1] = removed_by[counts[-1]]
    got = filter_audit.audit_filters(docs, labels)
    assert {tuple(r[:3]): list(r[3:]) for r in got.collect()} == want
    assert filter_audit.audit_filters(docs.limit(0), labels).count() == 0


def test_survivors_of_every_subset():
    cells = np.random.default_rng(3).integers(0, 50, (2, 8, 3))
    states = filter_audit.survivors_by_subset(cells)
    for subset in range(8):
        passing = [mask for mask in range(8) if not mask & subset]
        assert (states[:, subset] == cells[:, passing].sum(axis=1)).all()


def test_repeated_rows_and_rows_without_an_id(spark):
    text = sentence("t", 200)
    docs = spark.createDataFrame([(None, text, "a"), (5, text, "a"), (5, text, "a")], "doc_id long, text string, source string")
    labels = spark.createDataFrame([(5, 1, 1)], "doc_id long, quality int, toxic int")
    last = filter_audit.audit_filters(docs, labels).where("filter_order = 'ABCDE' and step = 5").first()
    assert (last.kept, last.removed, last.good_lost) == (1, 2, 1)
