"""How two tokenizers split the same text: groups of tokens between positions where both end.

Any range of bytes of a document gives a *fragment*: an open prefix (tokens up
to the first position where both tokenizers end), the closed groups after it,
and an open suffix.  Joining two fragments closes what the suffix of one and the prefix
of the next hold.  This is associative, so tasks read parts of a long
document on their own, and a tree of joins puts them together.

Texts are tokenized in pieces.  A piece begins with a space that follows a
character other than white space; neither tokenizer has tokens that span such a
position, so the groups of a piece are the same wherever it stands.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowcube.llm.tables import read_table, stored
from flowcube.llm.tokens import load_tokenizer, tokenizer_definition
from flowcube.llm.words import ragged

# Documents with more bytes are read in parts of this size.
PART_BYTES = 65_536
# Fragments that one task joins; a document of n parts takes log(n) rounds.
JOINED_PARTS = 16
# Pairs of ids whose counts every task gets (about 20 MB); counts of others are joined.
SHARED_PAIRS = 1_000_000
# Characters of distinct pieces whose groups a Python worker remembers.
REMEMBERED_CHARACTERS = 3_000_000

_PIECES = re.compile(r"\s*\S+(?:[^\S ]\s*\S+)*(?:[^\S ]\s*)?|\s+")
_NO_LINKS = np.zeros(0, np.int64)


@dataclass(frozen=True)
class Tokens:
    """Ids of tokens of both tokenizers, and where each ends in its document."""

    a: np.ndarray = field(default_factory=lambda: _NO_LINKS)
    a_end: np.ndarray = field(default_factory=lambda: _NO_LINKS)
    b: np.ndarray = field(default_factory=lambda: _NO_LINKS)
    b_end: np.ndarray = field(default_factory=lambda: _NO_LINKS)

    def between(self, low: int, high: int) -> Tokens:
        """Tokens that end after `low` and not after `high`."""
        i, j = np.searchsorted(self.a_end, [low, high], "right")
        k, m = np.searchsorted(self.b_end, [low, high], "right")
        return Tokens(self.a[i:j], self.a_end[i:j], self.b[k:m], self.b_end[k:m])

    def __add__(self, other: Tokens) -> Tokens:
        return Tokens(*(np.concatenate([getattr(self, c), getattr(other, c)]) for c in ("a", "a_end", "b", "b_end")))


@dataclass(frozen=True)
class Fragment:
    """What a range of bytes tells about a document's groups.

    Without a position in it where both tokenizers end, `closed` is false and all
    its tokens are in the prefix.  `links` holds a number for each link: the id
    of the first tokenizer in the upper half, that of the second in the lower.
    """

    prefix: Tokens = Tokens()
    suffix: Tokens = Tokens()
    closed: bool = False
    groups: str = ""
    n_a: int = 0
    n_b: int = 0
    n_groups: int = 0
    links: np.ndarray = field(default_factory=lambda: _NO_LINKS)

    def __add__(self, other: Fragment) -> Fragment:
        if not self.closed:
            return replace(other, prefix=self.prefix + other.prefix)
        between = self.suffix + other.prefix
        if not other.closed:
            return replace(self, suffix=between)
        parts = [self, close(between), other]
        return Fragment(
            self.prefix,
            other.suffix,
            True,
            ";".join(p.groups for p in parts if p.groups),
            *(sum(getattr(p, c) for p in parts) for c in ("n_a", "n_b", "n_groups")),
            np.concatenate([p.links for p in parts]),
        )


# The beginning of a document, where both tokenizers stand at the same position.
BEGINNING = Fragment(closed=True)


def ends_of(tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Positions where both tokenizers end a token, and those where at least one does."""
    last = int(max(tokens.a_end[-1:].sum(), tokens.b_end[-1:].sum()))
    first = int(min(tokens.a_end[0], tokens.b_end[0])) if len(tokens.a) and len(tokens.b) else 0
    marks = np.zeros((2, last - first + 1), bool)
    marks[0, tokens.a_end - first] = True
    marks[1, tokens.b_end - first] = True
    return np.flatnonzero(marks[0] & marks[1]) + first, np.flatnonzero(marks[0] | marks[1]) + first


def link_numbers(tokens: Tokens, ends: np.ndarray) -> np.ndarray:
    """A number for each link.  Between two neighbouring ends lies one: the tokens that cover this stretch."""
    return tokens.a[np.searchsorted(tokens.a_end, ends)] << 32 | tokens.b[np.searchsorted(tokens.b_end, ends)]


def group_names(tokens: Tokens, both: np.ndarray) -> list[str]:
    """Each group as text, such as "1,2|7"; `both` holds the positions where groups end."""
    sides = []
    for ids, end in ((tokens.a, tokens.a_end), (tokens.b, tokens.b_end)):
        cuts = np.searchsorted(end, both, "right").tolist()
        names = list(map(str, ids.tolist()))
        sides.append([names[i] if j == i + 1 else ",".join(names[i:j]) for i, j in zip([0, *cuts[:-1]], cuts, strict=True)])
    return list(map("|".join, zip(*sides, strict=True)))


def close(tokens: Tokens) -> Fragment:
    """Groups of tokens that begin and end where both tokenizers do."""
    if len(tokens.a) == 0:
        return BEGINNING
    both, either = ends_of(tokens)
    links = link_numbers(tokens, either)
    groups = ";".join(group_names(tokens, both))
    return Fragment(Tokens(), Tokens(), True, groups, len(tokens.a), len(tokens.b), len(both), links)


def fragment(tokens: Tokens) -> Fragment:
    """The fragment of any run of bytes, from the tokens that end in it."""
    both, _ = ends_of(tokens)
    if len(both) == 0:
        return Fragment(prefix=tokens)
    first, last = int(both[0]), int(both[-1])
    inside = close(tokens.between(first, last))
    return replace(inside, prefix=tokens.between(-1, first), suffix=tokens.between(last, 1 << 62))


class Aligner:
    """Aligns pieces of text under a byte-level tokenizer and a sentencepiece model."""

    def __init__(self, definition: str, model: bytes):
        self.first = load_tokenizer(definition)
        self.first.encode_special_tokens = True
        kind = json.loads(definition)
        self.first_bytes = np.zeros(self.first.get_vocab_size(), np.int64)
        for token, i in kind["model"]["vocab"].items():
            self.first_bytes[i] = len(token)
        self.second = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        if any("▁" in name.lstrip("▁") for name in names):
            raise ValueError("pieces are independent only if no token has a space after another character")
        self.second_bytes = [
            bytes([int(name[3:5], 16)]) if self.second.is_byte(i) else name.replace("▁", " ").encode()
            for i, name in enumerate(names)
        ]
        self.space = self.second.piece_to_id("▁")
        self._forget()

    def _forget(self) -> None:
        self.slots: dict[str, int] = {}
        self.groups: list[str] = []
        # For each slot: tokens of both tokenizers, groups, and whether they spell the piece.
        self.numbers = np.zeros((0, 4), np.int64)
        self.begin = np.zeros(1, np.int64)
        self.links = _NO_LINKS
        self.characters = 0

    def tokens(self, texts: list[str]) -> Iterator[Tokens | None]:
        """Tokens of texts that begin with a space; None if they don't spell the text."""
        firsts = self.first.encode_batch_fast(texts, add_special_tokens=False)
        # The second tokenizer puts a space before each text itself, unless nothing follows.
        seconds = [ids or [self.space] for ids in self.second.encode([text[1:] for text in texts], num_threads=1)]
        for text, first, b in zip(texts, firsts, seconds, strict=True):
            a, raw, spelled = np.array(first.ids, np.int64), text.encode(), [self.second_bytes[i] for i in b]
            a_end = np.cumsum(self.first_bytes[a])
            if b"".join(spelled) != raw or a_end[-1] != len(raw):
                yield None
            else:
                yield Tokens(a, a_end, np.array(b, np.int64), np.cumsum([len(x) for x in spelled]))

    def learn(self, pieces: set[str]) -> None:
        """Remember the groups of new pieces."""
        new = [piece for piece in pieces if piece not in self.slots]
        if self.characters + sum(map(len, new)) > REMEMBERED_CHARACTERS:
            self._forget()
            new = list(pieces)
        self.characters += sum(map(len, new))
        # Pieces in a row are a text like any other, unless one ends in white space.
        joinable = [piece for piece in new if not piece[-1].isspace()]
        runs = [joinable[i : i + 500] for i in range(0, len(joinable), 500)]
        single = [[piece] for piece in new if piece[-1].isspace()]
        found = [self._remember(run, tokens) for run, tokens in self._spelled(runs + single)]
        if found:
            numbers, sizes, links = (np.concatenate(x) for x in zip(*found, strict=True))
            self.numbers = np.concatenate([self.numbers, numbers])
            self.begin = np.concatenate([self.begin, self.begin[-1] + np.cumsum(sizes)])
            self.links = np.concatenate([self.links, links])

    def _spelled(self, runs: list[list[str]]) -> Iterator[tuple[list[str], Tokens | None]]:
        """Tokens of runs of pieces; a run that isn't spelled is read piece by piece."""
        for i in range(0, len(runs), 64):
            some = runs[i : i + 64]
            for run, tokens in zip(some, self.tokens(["".join(run) for run in some]), strict=True):
                if tokens is None and len(run) > 1:
                    yield from self._spelled([[piece] for piece in run])
                else:
                    yield run, tokens

    def _remember(self, run: list[str], tokens: Tokens | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Give new pieces slots.  Returns the numbers of each, how many links it has, and the links."""
        known = len(self.slots)
        self.slots.update(zip(run, range(known, known + len(run)), strict=True))
        if tokens is None:
            self.groups.append("")
            return np.zeros((1, 4), np.int64), np.zeros(1, np.int64), _NO_LINKS
        ends = np.cumsum([len(piece.encode()) for piece in run])
        both, either = ends_of(tokens)
        names = group_names(tokens, both)
        until = [np.searchsorted(at, ends, "right") for at in (tokens.a_end, tokens.b_end, both, either)]
        cuts = until[2].tolist()
        self.groups += [";".join(names[i:j]) for i, j in zip([0, *cuts[:-1]], cuts, strict=True)]
        *numbers, n_links = (np.diff(x, prepend=0) for x in until)
        return np.column_stack([*numbers, np.ones(len(run), np.int64)]), n_links, link_numbers(tokens, either)

    def whole(self, pieces: list[str]) -> Fragment | None:
        """The groups of known pieces in a row; None if one isn't spelled."""
        if not pieces:
            return BEGINNING
        slots = np.array([self.slots[piece] for piece in pieces])
        n_a, n_b, n_groups, spelled = self.numbers[slots].sum(axis=0).tolist()
        if spelled < len(pieces):
            return None
        links = self.links[ragged(self.begin[slots], self.begin[slots + 1] - self.begin[slots])]
        groups = ";".join([self.groups[slot] for slot in slots.tolist()])
        return Fragment(Tokens(), Tokens(), True, groups, n_a, n_b, n_groups, links)


@lru_cache(maxsize=1)
def _aligner(definition: str, model: bytes) -> Aligner:
    """The aligner of this Python worker, shared by the tasks it runs one after another."""
    return Aligner(definition, model)


_LINKS, _TIMES = T.ArrayType(T.LongType()), T.ArrayType(T.IntegerType())
_COUNTS = [T.StructField(c, T.LongType()) for c in ("n_a", "n_b", "n_groups")]
_PARTS = T.StructType(
    [T.StructField("document", T.StringType()), T.StructField("part", T.LongType())]
    + [T.StructField(c, T.LongType()) for c in ("begin", "low", "high")]
    + [T.StructField("text", T.StringType())]
)
_OPEN = [f"{side}_{c}" for side in ("prefix", "suffix") for c in ("a", "a_end", "b", "b_end")]
_FRAGMENTS = T.StructType(
    [T.StructField("document", T.StringType()), T.StructField("part", T.LongType()), T.StructField("broken", T.BooleanType())]
    + [T.StructField(c, _LINKS) for c in _OPEN]
    + [T.StructField("closed", T.BooleanType()), T.StructField("groups", T.StringType()), *_COUNTS, T.StructField("links", _LINKS)]
)


def cut_parts(text: str, size: int) -> Iterator[tuple[int, int, int, str]]:
    """Cut a text into ranges of about `size` bytes: (begin, low, high, pieces that touch the range).

    The range goes from byte `low` to `high` of the text, and its pieces begin at
    `begin`.  Cuts fall anywhere, but once in a piece at most.
    """
    pieces = _PIECES.findall(text)
    ends = np.cumsum([len(piece.encode()) for piece in pieces])
    cuts = np.arange(size, int(ends[-1]), size)
    cuts = cuts[np.unique(np.searchsorted(ends, cuts), return_index=True)[1]]
    edges = [0, *cuts.tolist(), int(ends[-1])]
    for low, high in zip(edges[:-1], edges[1:], strict=True):
        i, j = int(np.searchsorted(ends, low, "right")), int(np.searchsorted(ends, high))
        yield (int(ends[i - 1]) if i else 0), low, high, "".join(pieces[i : j + 1])


def read_part(aligner: Aligner, begin: int, low: int, high: int, text: str) -> Fragment | None:
    """The fragment of a range of a text; None if a tokenizer doesn't spell the text."""
    pieces = _PIECES.findall(text)
    ends = begin + np.cumsum([len(piece.encode()) for piece in pieces])
    starts = np.concatenate([[begin], ends[:-1]])
    inside = (starts >= low) & (ends <= high)
    aligner.learn({piece for piece, whole in zip(pieces, inside, strict=True) if whole})

    def cut(i: int) -> Fragment | None:
        """Part of a piece at the edge of the range."""
        (tokens,) = aligner.tokens([pieces[i]])
        if tokens is None:
            return None
        placed = replace(tokens, a_end=tokens.a_end + starts[i], b_end=tokens.b_end + starts[i])
        return fragment(placed.between(low, high))

    # Where a piece begins, both tokenizers stand, which BEGINNING says.
    found = [cut(0)] if not inside[0] else []
    found += [aligner.whole([piece for piece, whole in zip(pieces, inside, strict=True) if whole])] if inside.any() else []
    found += [BEGINNING, cut(len(pieces) - 1)] if len(pieces) > 1 and not inside[-1] else []
    return None if any(f is None for f in found) else sum(found[1:], found[0])


def _row(document: str, part: int, whole: Fragment | None) -> dict:
    found = whole or Fragment()
    ends = {f"{side}_{c}": getattr(getattr(found, side), c) for side in ("prefix", "suffix") for c in ("a", "a_end", "b", "b_end")}
    rest = {c: getattr(found, c) for c in ("closed", "groups", "n_a", "n_b", "n_groups", "links")}
    return {"document": document, "part": part, "broken": whole is None} | ends | rest


def _fragment_of(row: dict) -> Fragment | None:
    if row["broken"]:
        return None
    sides = [Tokens(*(np.asarray(row[f"{side}_{c}"], np.int64) for c in ("a", "a_end", "b", "b_end"))) for side in ("prefix", "suffix")]
    links = np.asarray(row["links"], np.int64)
    return Fragment(*sides, *(row[c] for c in ("closed", "groups", "n_a", "n_b", "n_groups")), links)


def join_parts(rows: pd.DataFrame) -> pd.DataFrame:
    """Join neighbouring fragments of one document."""
    rows = rows.sort_values("part").to_dict("records")
    found = [_fragment_of(row) for row in rows]
    whole = None if None in found else sum(found[1:], found[0])
    return pd.DataFrame([_row(rows[0]["document"], rows[0]["part"] // JOINED_PARTS, whole)])


def read_long_documents(long: DataFrame, definition, model, size: int) -> DataFrame:
    """Fragments of whole documents (document, text), read in parts and joined in a tree."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for document, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                for part, found in enumerate(cut_parts(" " + text, size)):
                    yield pa.RecordBatch.from_pylist([dict(zip(_PARTS.names, (document, part, *found), strict=True))])

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = _aligner(definition.value, model.value)
        for batch in batches:
            found = [read_part(aligner, *row) for row in batch[["begin", "low", "high", "text"]].itertuples(index=False)]
            yield pd.DataFrame([_row(*row) for row in zip(batch["document"], batch["part"], found, strict=True)])

    parts = stored(long.mapInArrow(cut, _PARTS), "parts")
    last = parts.agg(F.max("part")).first()[0] or 0
    joined = parts.repartition("document", "part").mapInPandas(read, _FRAGMENTS)
    while last > 0:
        joined = joined.groupBy("document", F.floor(F.col("part") / JOINED_PARTS)).applyInPandas(join_parts, _FRAGMENTS)
        last //= JOINED_PARTS
    return joined


def align_tokens(docs: DataFrame, tokenizer_path: str | None, model_path: str | None, part_bytes: int) -> DataFrame:
    """Per row of (id, text): token and group counts, the groups' digest, and its distinct links with their numbers."""
    context = docs.sparkSession.sparkContext
    definition = context.broadcast(tokenizer_definition(tokenizer_path))
    with open(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = context.broadcast(file.read())
    found = [*_COUNTS, T.StructField("groups_sha256", T.StringType()), T.StructField("links", _LINKS), T.StructField("times", _TIMES)]
    schema = T.StructType([docs.schema["id"], *found])

    def rows(ids: pa.Array, fragments: list[Fragment | None]) -> pa.RecordBatch:
        """The documents of fragments that begin and end with them."""
        fragments = [f or BEGINNING for f in fragments]
        counts = [pa.array([getattr(f, c) for f in fragments], pa.int64()) for c in ("n_a", "n_b", "n_groups")]
        digests = pa.array([hashlib.sha256(f.groups.encode()).hexdigest() if f.groups else "" for f in fragments], pa.string())
        links, times = [], []
        for f in fragments:
            distinct, number = np.unique(f.links, return_counts=True)
            links.append(distinct)
            times.append(number.astype(np.int32))
        edges = pa.array(np.concatenate([[0], np.cumsum([len(x) for x in links])]).astype(np.int32))
        kinds = ((links, np.int64), (times, np.int32))
        lists = [pa.ListArray.from_arrays(edges, pa.array(np.concatenate([np.zeros(0, kind), *x]))) for x, kind in kinds]
        return pa.RecordBatch.from_arrays([ids, *counts, digests, *lists], names=schema.names)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(definition.value, model.value)
        for batch in batches:
            for i in range(0, batch.num_rows, 1024):
                some = batch.slice(i, 1024)
                pieces = [_PIECES.findall(" " + text) if text else [] for text in some.column(1).to_pylist()]
                aligner.learn(set().union(*pieces))
                yield rows(some.column(0), [aligner.whole(found) for found in pieces])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                whole = _fragment_of(row)
                yield rows(pa.array([row["id"]], batch.schema.field("id").type), [whole and BEGINNING + whole])

    is_long = F.octet_length("text") > part_bytes
    short = docs.where(~F.coalesce(is_long, F.lit(False))).mapInArrow(align, schema)
    # The key is written with the texts, so it stays the same when a task runs again.
    long = stored(docs.where(is_long).withColumn("document", F.uuid()), "long-documents")
    joined = read_long_documents(long.select("document", "text"), definition, model, part_bytes)
    joined = joined.join(long.select("document", "id"), "document").select("id", *_FRAGMENTS.names[2:])
    return short.unionAll(joined.mapInArrow(finish, schema))


def count_links(aligned: DataFrame) -> DataFrame:
    """(link, count, best): links of each pair of ids in all texts, and whether its second id has no more frequent one."""
    pairs = aligned.select(F.inline(F.arrays_zip(F.col("links").alias("link"), F.col("times").alias("times"))))
    counts = stored(pairs.groupBy("link").agg(F.sum("times").alias("count")), "links")
    second = F.col("link").bitwiseAND(F.lit(0xFFFFFFFF)).alias("second")
    highest = counts.groupBy(second).agg(F.max("count").alias("highest"))
    return counts.select("*", second).join(highest, "second").select("link", "count", (F.col("count") == F.col("highest")).alias("best"))


def score_links(aligned: DataFrame, links: DataFrame, shared_pairs: int) -> DataFrame:
    """Add n_links, n_best and count_sum to each text.

    Counts of the most frequent links go to every task.  Others, in few texts
    each, are joined.
    """
    frequent = links.orderBy(F.desc("count"), "link").limit(shared_pairs).toArrow()
    link, count, best = (frequent.column(c).to_numpy() for c in ("link", "count", "best"))
    order = np.argsort(link)
    shared = aligned.sparkSession.sparkContext.broadcast((link[order], count[order], best[order].astype(np.int64)))
    names = ["n_links", "n_best", "count_sum"]
    kept = [f for f in aligned.schema.fields if f.name not in ("links", "times")]
    numbers = [T.StructField(c, T.LongType()) for c in names]
    schema = T.StructType([*kept, *numbers, T.StructField("rare", _LINKS), T.StructField("rare_times", _TIMES)])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        link, count, best = shared.value
        # Workers that aligned texts before needn't remember their pieces any longer.
        _aligner.cache_clear()
        for batch in (some.slice(i, 1024) for some in batches for i in range(0, some.num_rows, 1024)):
            lists, times = batch.column("links"), batch.column("times").flatten().to_numpy()
            edges = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
            mine = lists.flatten().to_numpy()
            at = np.minimum(np.searchsorted(link, mine), max(len(link) - 1, 0))
            known = link[at] == mine if len(link) else np.zeros(len(mine), bool)
            at = at[known]

            def total(values: np.ndarray, edges: np.ndarray = edges) -> pa.Array:
                return pa.array(np.diff(np.concatenate([[0], np.cumsum(values)])[edges]))

            n_best, count_sum = np.zeros(len(mine), np.int64), np.zeros(len(mine), np.int64)
            n_best[known], count_sum[known] = best[at] * times[known], count[at] * times[known]
            rare = pa.array(np.concatenate([[0], np.cumsum(~known)])[edges].astype(np.int32))
            others = [pa.ListArray.from_arrays(rare, pa.array(x[~known])) for x in (mine, times)]
            columns = [batch.column(f.name) for f in kept] + [total(times), total(n_best), total(count_sum), *others]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    scored = aligned.mapInArrow(score, schema)
    if len(link) < shared_pairs:
        return scored.drop("rare", "rare_times")
    scored = stored(scored.withColumn("row", F.monotonically_increasing_id()), "scored-texts")
    rare = scored.select("row", F.inline(F.arrays_zip(F.col("rare").alias("link"), F.col("rare_times").alias("times"))))
    more = rare.join(links, "link").groupBy("row").agg(
        F.sum(F.col("times") * F.col("best").cast("int")).alias("more_best"), F.sum(F.col("times") * F.col("count")).alias("more")
    )
    sums = {"n_best": F.col("n_best") + F.coalesce("more_best", F.lit(0)), "count_sum": F.col("count_sum") + F.coalesce("more", F.lit(0))}
    return scored.join(more, "row", "left").withColumns(sums).drop("row", "rare", "rare_times", "more_best", "more")


def compare_tokenizers(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    tokenizer_path: str | None = None,
    model_path: str | None = None,
    part_bytes: int = PART_BYTES,
    shared_pairs: int = SHARED_PAIRS,
) -> DataFrame:
    """How a byte-level tokenizer (a) and a sentencepiece model (b) split each text.

    Both read the text with a space before it, special strings as plain text.
    Where both end a token, a group ends.  A link is a pair of tokens, one of
    each, whose bytes overlap.  Returns a row for each input row: the id, n_a and n_b
    (tokens), n_groups, n_links, n_best (links whose pair of ids is the most
    frequent one in all texts for its id of b, ties included), count_sum
    (that frequency, summed over links) and groups_sha256, the digest of all groups
    as in "1,2|7;3|8,9".  Null and empty texts, and those that a tokenizer
    doesn't spell out again, have no tokens: zeros and an empty digest.  Ids may be null
    or repeated; other columns aren't read.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    aligned = stored(align_tokens(texts, tokenizer_path, model_path, part_bytes), "aligned-texts")
    scored = score_links(aligned, count_links(aligned), shared_pairs)
    numbers = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
    return scored.select(F.col("id").alias(id_column), *numbers)


def aligned_documents(spark: SparkSession, base: str) -> DataFrame:
    """How two public tokenizers split each document, and how common its pairs of tokens are."""
    return compare_tokenizers(read_table(spark, base, "documents"))
