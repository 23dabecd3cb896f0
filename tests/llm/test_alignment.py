"""Token alignment against a plain walk over both token lists, and joins of fragments in any order."""

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from flowcube.llm import alignment
from flowcube.llm.tokens import tokenizer_definition
from tests.llm.corpus import sentence

FOLDER = os.environ["TOKENIZER_DIR"]
# Made up for the test: special strings, odd white space, characters outside both vocabularies, long runs.
TEXTS = [
    "<|endoftext|> </s> x", "▁a b", "x ▁ y", "a  b \n\n c\t d", "\n", " ", "a\n", "b\t ", "é　 b\x00 c\x85 d", "a\x1c b", "😀 " * 90,
    "a" * 900, " " * 300, "", None, "a b" * 99, *(sentence(i, 80) for i in range(9)), f"{sentence('x', 400)}\n{'z' * 500} end",
]


@pytest.fixture(scope="module")
def tokenizers():
    first = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    return first, sentencepiece.SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model")


def walk(tokenizers, text):
    """Groups and links of one text, token by token; None without tokens."""
    first, second = tokenizers
    if not text:
        return None
    names = {i: t for t, i in first.get_vocab().items()}
    a, b = first.encode(f" {text}", add_special_tokens=False).ids, second.encode(text)
    size_a = [len(names[i]) for i in a]
    spelled = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
    if b"".join(spelled) != f" {text}".encode():
        return None
    size_b = list(map(len, spelled))
    i = j = 0
    end_a, end_b, groups, links = size_a[0], size_b[0], [([a[0]], [b[0]])], []
    while True:
        links.append((a[i], b[j]))
        if end_a == end_b and i == len(a) - 1:
            return a, b, groups, links
        step_a, step_b = end_a <= end_b, end_b <= end_a
        if step_a and step_b:
            groups.append(([], []))
        if step_a:
            i += 1
            end_a += size_a[i]
            groups[-1][0].append(a[i])
        if step_b:
            j += 1
            end_b += size_b[j]
            groups[-1][1].append(b[j])


@pytest.mark.parametrize(("part_bytes", "shared_pairs"), [(65_536, 1_000_000), (300, 50)])
def test_matches_a_plain_walk(spark, tokenizers, part_bytes, shared_pairs):
    docs = spark.createDataFrame([(i // 2, t, "extra") for i, t in enumerate(TEXTS)], "doc_id long, text string, links string")
    found = [walk(tokenizers, t) for t in TEXTS]
    count = Counter(link for f in found if f for link in f[3])
    best = {b: max(n for (_, x), n in count.items() if x == b) for _, b in count}
    want = []
    for i, f in enumerate(found):
        if f is None:
            want.append((i // 2, 0, 0, 0, 0, 0, 0, ""))
            continue
        a, b, groups, links = f
        text = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        sums = sum(count[x] == best[x[1]] for x in links), sum(count[x] for x in links)
        want.append((i // 2, len(a), len(b), len(groups), len(links), *sums, hashlib.sha256(text.encode()).hexdigest()))
    got = alignment.compare_tokenizers(docs, part_bytes=part_bytes, shared_pairs=shared_pairs)
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert alignment.compare_tokenizers(docs.limit(0)).count() == 0


@pytest.fixture(scope="module")
def aligner():
    with open(f"{FOLDER}/piece_bpe_32k.model", "rb") as file:
        return alignment.Aligner(tokenizer_definition(), file.read())


@settings(max_examples=60, deadline=None)
@given(st.text("ab é,\n漢", min_size=1, max_size=60), st.integers(1, 30), st.randoms(use_true_random=False))
def test_fragments_join_in_any_order(aligner, text, size, draw):
    parts = [alignment.read_part(aligner, *part) for part in alignment.cut_parts(f" {text}", size)]
    parts.insert(0, alignment.BEGINNING)
    while len(parts) > 1:
        i = draw.randrange(len(parts) - 1)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    (tokens,) = aligner.tokens([f" {text}"])
    whole = alignment.close(tokens)
    assert parts[0].groups == whole.groups and sorted(parts[0].links) == sorted(whole.links)
    assert (parts[0].n_a, parts[0].n_b, parts[0].n_groups) == (whole.n_a, whole.n_b, whole.n_groups)
