"""Token ids and token counts of whole texts under a byte-level BPE tokenizer.

Text before and after a *stable boundary* is tokenized independently: a
position that follows a character other than white space and precedes ASCII
white space.  No pre-token of a byte-level tokenizer spans such a position,
and what follows it is split without regard to what came before.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from tokenizers import Tokenizer

from flowcube.llm.tables import read_table
from flowcube.llm.words import BYTE_VALUES, ragged, range_hashes, text_blocks

CHUNK_CHARS = 32_768
OVERLAP_CHARS = 512
# Distinct pieces of text whose ids a Python worker remembers (about 40 bytes each).
MEMORY_PIECES = 4_000_000


def default_tokenizer_path() -> str:
    """The public byte-level BPE tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def tokenizer_definition(path: str | None = None) -> str:
    """Read a tokenizer file on the driver; executors get its content, not its path."""
    with open(path or default_tokenizer_path(), encoding="utf-8") as file:
        definition = file.read()
    kind = json.loads(definition)
    splitter = kind.get("pre_tokenizer") or {}
    if splitter.get("type") != "ByteLevel" or splitter.get("add_prefix_space") or kind.get("normalizer"):
        raise ValueError("stable boundaries are proven only for byte-level tokenizers without prefix space")
    return definition


def load_tokenizer(definition: str) -> Tokenizer:
    """One thread per task: Spark already runs a task on every core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=1)
def piece_encoder(definition: str) -> PieceEncoder:
    """The encoder of this Python worker, shared by the tasks it runs one after another."""
    return PieceEncoder(definition)


def stable_pieces(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte positions where the pieces of a block begin: at rows and at stable boundaries.

    Positions after a character that may be non-ASCII white space don't count.
    """
    begins = np.zeros(len(data) + 1, bool)
    if len(data) > 1:
        before, white = data[:-1], ((data >= 9) & (data <= 13)) | (data == 32)
        doubtful = np.zeros(len(before), bool)
        doubtful[1:] = (data[:-2] == 0xC2) & ((before[1:] == 0x85) | (before[1:] == 0xA0))
        doubtful[2:] |= (data[:-3] >= 0xE1) & (data[:-3] <= 0xE3) & (before[2:] >= 0x80) & (before[1:-1] >= 0x80)
        begins[1:-1] = white[1:] & (before > 32) & ~doubtful
    begins[offsets[:-1]] = True
    return np.flatnonzero(begins[: len(data)])


class PieceEncoder:
    """Encodes blocks of texts, tokenizing each distinct piece between stable boundaries once."""

    def __init__(self, definition: str):
        self.tokenizer = load_tokenizer(definition)
        kind = json.loads(definition)
        # Each character of a byte-level token stands for one byte.
        lengths = {i: len(token) for token, i in kind["model"]["vocab"].items()}
        lengths |= {t["id"]: len(t["content"].encode()) for t in kind["added_tokens"]}
        self.token_bytes = np.zeros(max(lengths) + 1, np.int64)
        self.token_bytes[list(lengths)] = list(lengths.values())
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.slots = np.zeros(0, np.int64)
        self.begin = np.zeros(1, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _tokenize(self, texts: list[str]) -> np.ndarray:
        encoded = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(encoded), np.uint32, sum(map(len, encoded)))

    def _learn(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, joinable: np.ndarray) -> np.ndarray:
        """Tokenize new pieces, joined to longer texts where both sides of every joint are stable.

        Returns each piece's slot.
        """
        order = np.concatenate([np.flatnonzero(joinable), np.flatnonzero(~joinable)])
        sizes = (ends - starts)[order]
        edges = np.concatenate([[0], np.cumsum(sizes)])
        raw = data[ragged(starts[order], sizes)].tobytes()
        n_joined = int(joinable.sum())
        cuts = np.unique(np.concatenate([np.arange(0, n_joined, 500), np.arange(n_joined, len(order) + 1)]))
        cuts = edges[cuts].tolist()
        ids = self._tokenize([raw[a:b].decode("utf-8") for a, b in zip(cuts[:-1], cuts[1:], strict=True)])
        reached = np.cumsum(self.token_bytes[ids])
        slots = np.empty(len(order), np.int64)
        slots[order] = np.arange(len(self.begin) - 1, len(self.begin) - 1 + len(order))
        self.begin = np.concatenate([self.begin, self.begin[-1] + np.searchsorted(reached, edges[1:], "right")])
        self.ids = np.concatenate([self.ids, ids])
        return slots

    def _find(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the pieces of a block begin, and the slot that holds each one's ids."""
        starts = stable_pieces(data, offsets)
        distinct, first, back = np.unique(
            range_hashes(BYTE_VALUES[data], starts), return_index=True, return_inverse=True
        )
        if len(self.hashes) + len(distinct) > MEMORY_PIECES:
            self._forget()
        at = np.searchsorted(self.hashes, distinct)
        new = np.ones(len(distinct), bool)
        inside = at < len(self.hashes)
        new[inside] = self.hashes[at[inside]] != distinct[inside]
        if new.any():
            ends = np.append(starts[1:], len(data))
            at_edge = np.isin(starts, offsets) | np.isin(ends, offsets)
            pick = first[new]
            slots = self._learn(data, starts[pick], ends[pick], ~at_edge[pick])
            self.hashes = np.insert(self.hashes, at[new], distinct[new])
            self.slots = np.insert(self.slots, at[new], slots)
        return starts, self.slots[np.searchsorted(self.hashes, distinct)][back]

    def counts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Tokens of each row of a block."""
        if len(data) == 0:
            return np.zeros(len(offsets) - 1, np.int64)
        starts, slots = self._find(data, offsets)
        total = np.concatenate([[0], np.cumsum(self.begin[slots + 1] - self.begin[slots])])
        return np.diff(total[np.searchsorted(starts, offsets)])

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of a block's rows, end to end, and the offsets of each row in them."""
        if len(data) == 0:
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        starts, slots = self._find(data, offsets)
        sizes = self.begin[slots + 1] - self.begin[slots]
        total = np.concatenate([[0], np.cumsum(sizes)])
        return self.ids[ragged(self.begin[slots], sizes)], total[np.searchsorted(starts, offsets)]


def spliced_count(token_starts: Callable[[str], np.ndarray], text: str, chunk: int, overlap: int) -> int:
    """Count the tokens of a long text from overlapping chunks.

    `token_starts` gives the character offset at which each token of a text
    begins.  Each chunk begins `overlap` characters before the last one ends.
    The two are spliced at a stable boundary in the overlap at which both
    begin a token.  Where there is none, the overlap grows fourfold, up to the
    last splice; then the chunk itself has grown.
    """
    done, floor, end = 0, 0, min(chunk, len(text))
    left = token_starts(text[:end])
    while end < len(text):
        width, cut = overlap, None
        while cut is None:
            begin = max(floor, end - width)
            stop = min(len(text), max(begin + chunk, end + width))
            right = token_starts(text[begin:stop]) + begin
            if begin == floor:
                cut = floor
                break
            shared = np.intersect1d(left, right)
            shared = shared[(shared > begin) & (shared < end)].tolist()
            cut = next((p for p in shared if text[p] in " \t\n\v\f\r" and not text[p - 1].isspace()), None)
            width *= 4
        done += int(((left >= floor) & (left < cut)).sum())
        left, floor, end = right[right >= cut], cut, stop
    return done + len(left)


def count_tokens(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    tokenizer_path: str | None = None,
    limit: int = 512,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Bytes and tokens of every text, and whether it has more than `limit` tokens.

    Texts of more than `chunk_chars` characters are counted in overlapping
    chunks (``spliced_count``), so memory doesn't grow with a text.  Returns a
    row for each input row: the id, n_bytes, n_tokens, over_limit.  Null text
    is empty and has no tokens; ids may be null or repeated; other input
    columns aren't read.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer_definition(tokenizer_path))
    schema = T.StructType(
        [
            docs.schema[id_column],
            T.StructField("n_bytes", T.LongType()),
            T.StructField("n_tokens", T.LongType()),
            T.StructField("over_limit", T.BooleanType()),
        ]
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(definition.value)

        def token_starts(text: str) -> np.ndarray:
            offsets = encoder.tokenizer.encode(text, add_special_tokens=False).offsets
            return np.fromiter((a for a, _ in offsets), np.int64, len(offsets))

        for batch in batches:
            sizes, tokens = [], []
            for _, data, offsets in text_blocks(batch.column(1)):
                n_bytes = np.diff(offsets)
                long = n_bytes > chunk_chars
                short = ~np.repeat(long, n_bytes)
                kept = np.concatenate([[0], np.cumsum(np.where(long, 0, n_bytes))])
                n_tokens = encoder.counts(data[short], kept)
                for row in np.flatnonzero(long):
                    text = data[offsets[row] : offsets[row + 1]].tobytes().decode("utf-8")
                    n_tokens[row] = spliced_count(token_starts, text, chunk_chars, overlap_chars)
                sizes.append(n_bytes)
                tokens.append(n_tokens)
            if sizes:
                n_tokens = np.concatenate(tokens)
                columns = [batch.column(0), pa.array(np.concatenate(sizes)), pa.array(n_tokens), pa.array(n_tokens > limit)]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return docs.select(id_column, text_column).mapInArrow(count, schema)


def document_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    return count_tokens(read_table(spark, base, "documents"))
