"""Token counts, splicing of long texts and packing, against the tokenizer library and brute force."""

import struct
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from flowcube.llm import packing, tokens
from flowcube.llm.words import text_blocks
from tests.llm.corpus import documents, sentence

# Made-up texts with what splits tokens in odd places: white space of all kinds, control strings, other scripts.
ODD_TEXTS = [
    "", " ", "a", "  two  spaces  ", "x<|endoftext|> y", "tab\tnew\n\n line", "日本 語　 x", "no\u00a0 break  \u2003 em", "it's 3's 12ab, é!\r\n",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokens.default_tokenizer_path())


def test_pieces_give_the_ids_of_the_whole_text(tokenizer):
    texts = [*ODD_TEXTS, sentence(1, 400), "\x1c a \x1f b"]
    encoder = tokens.PieceEncoder(tokens.tokenizer_definition())
    for _ in range(2):  # the second time all pieces are known
        for row, data, offsets in text_blocks(pa.array(texts), 64):
            ids, edges = encoder.encode(data, offsets)
            for i in range(len(offsets) - 1):
                assert ids[edges[i] : edges[i + 1]].tolist() == tokenizer.encode(texts[row + i]).ids


@pytest.mark.parametrize("text", [sentence(2, 900), "x" * 3000 + " " + "y" * 900, " " * 2000 + "end", *ODD_TEXTS])
def test_spliced_count_is_exact_however_small_the_chunks(tokenizer, text):
    def starts(part):
        return np.array([a for a, _ in tokenizer.encode(part).offsets], np.int64)

    assert tokens.spliced_count(starts, text, chunk=200, overlap=8) == len(tokenizer.encode(text).ids)


def test_counts_for_every_row(spark, tokenizer):
    docs = documents(spark, [*ODD_TEXTS, None, (None, "a b"), (3, "a b"), (3, "a b"), sentence(3, 600)])
    got = tokens.count_tokens(docs, chunk_chars=1000, overlap_chars=50).toPandas()
    texts = [r.text or "" for r in docs.collect()]
    assert sorted(got.n_tokens) == sorted(len(tokenizer.encode(t).ids) for t in texts)
    assert sorted(got.n_bytes) == sorted(len(t.encode()) for t in texts)
    assert (got.over_limit == (got.n_tokens > 512)).all()
    assert tokens.count_tokens(docs.limit(0)).count() == 0


def test_packing_places_every_token_once(spark, tokenizer):
    docs = documents(spark, [sentence(i, 5 + 7 * i % 90) for i in range(60)] + ["", None, (None, "a"), (7, "a"), (7, "a")])
    got = packing.pack_documents(docs, capacity=64).toPandas()
    want = []
    for row in docs.collect():
        ids = [*tokenizer.encode(row.text or "").ids, 0]
        first = len(ids) % 64 or 64
        edges = [0, *range(first, len(ids) + 1, 64)]
        want += [(a, b - a, zlib.crc32(struct.pack(f"<{b - a}I", *ids[a:b]))) for a, b in zip(edges, edges[1:])]
    assert sorted(zip(got.start, got.length, got.ids_crc32)) == sorted(want)
    for _, sequence in got.sort_values("offset").groupby("sequence_id"):
        assert (sequence.offset == sequence.length.cumsum() - sequence.length).all()
        assert sequence.length.sum() <= 64
    assert packing.pack_documents(docs.limit(0)).count() == 0


def test_bin_completion_beats_best_fit():
    # Best fit puts 6 + 4 together and needs four bins of 12; 6 + 6, 4 + 4 + 4 and 5 + 7 need three.
    counts = {7: 1, 6: 2, 5: 1, 4: 3}
    best = packing.complete_bins(counts, 12)
    assert sum(n for _, n in best) == 3
    used = {}
    for filling, times in best:
        assert sum(length * copies for length, copies in filling) <= 12
        for length, copies in filling:
            used[length] = used.get(length, 0) + copies * times
    assert used == counts
