"""Document quality by co-training.

Two naive Bayes classifiers see different things: one the words of a text, the
other the page's metadata (language, source, length and layout).  Over some
rounds each labels the unlabelled documents of the whole corpus that it is
surest of, a larger share each time, for the other to learn from.  A logistic regression on documents set aside then calibrates and
combines the two views, and scores every document.  Poor quality and toxicity
are learned apart; a document is good as far as it has neither.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowcube.llm.tables import read_table, stored
from flowcube.llm.words import shingle_sets, split_words, text_blocks

# Labelled documents that the classifiers learn from, whatever the corpus.
LABELLED_ROWS = 12_000
ROUNDS = 4
# Deviations from chance at which a word or trait counts; fewer let copied documents teach their own words.
EVIDENCE = 8
BUCKETS = 1 << 16
# Steps in which margins are counted, from the lowest to the highest.
MARGIN_STEPS = 2048
METADATA = ("lang", "source", "n_chars")
VIEWS = ("words", "page")
_SYMBOL = np.zeros(256, bool)
_SYMBOL[[ord(c) for c in "!#$%&*+/<=>@[\\]^_`{|}~"]] = True


@dataclass
class Features:
    """Buckets of each document: those of document d are value[first[d]:first[d + 1]]."""

    first: np.ndarray
    value: np.ndarray

    def row(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def sums(self, weights: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(weights[self.value])])[self.first])


def word_features(data: np.ndarray, offsets: np.ndarray) -> Features:
    """The distinct words of each text, hashed."""
    words = split_words(data, offsets, fold_case=True)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(words.first))
    both = np.unique(row * BUCKETS + (words.value >> np.uint64(48)).astype(np.int64))
    return Features(np.searchsorted(both // BUCKETS, np.arange(len(offsets))), both % BUCKETS)


def page_features(data: np.ndarray, offsets: np.ndarray, metadata: list[np.ndarray]) -> Features:
    """Metadata of each page and the layout of its text, in steps; every one has a bucket range of its own."""
    size = np.maximum(np.diff(offsets), 1)

    def share(marked: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(marked)])[offsets]) / size

    words = split_words(data, offsets)
    runs = np.maximum(np.diff(words.first) - 2, 1)
    distinct = np.diff(shingle_sets(words, 3)[1]) / runs
    shares = [share((data >= 65) & (data <= 90)), share(_SYMBOL[data]), share((data >= 48) & (data <= 57)), distinct]
    steps = [np.round(24 * np.sqrt(np.minimum(s, 1))).astype(np.int64) for s in shares]
    steps.append(np.log2(size).astype(np.int64))
    codes = np.stack([*steps, *metadata], axis=1) % 4096 + 4096 * np.arange(len(steps) + len(metadata))
    return Features(np.arange(len(offsets)) * codes.shape[1], codes.ravel())


def count_buckets(seen: Features, chosen: np.ndarray) -> np.ndarray:
    """In how many of the chosen documents each bucket occurs."""
    return np.bincount(seen.value[np.repeat(chosen, np.diff(seen.first))], minlength=BUCKETS)


def learn_weights(counts: np.ndarray, evidence: float) -> np.ndarray:
    """Log-odds of each bucket for good documents, from its counts in bad and good ones.

    0 where the classes differ by fewer than `evidence` deviations.
    """
    both = counts[0] + counts[1] + 0.5
    totals = [c.sum() + 1 for c in counts]
    expected = both * totals[0] / sum(totals)
    clear = np.abs(counts[0] - expected) > evidence * np.sqrt(expected)
    smooth = 2 * both / both.sum() * min(totals) ** 0.5
    odds = [np.log((c + smooth) / (t + smooth.sum())) for c, t in zip(counts, totals, strict=True)]
    return np.where(clear, odds[1] - odds[0], 0)


def fit_logistic(x: np.ndarray, good: np.ndarray, steps: int = 25) -> np.ndarray:
    """Weights of a slightly damped logistic regression, by Newton's method."""
    beta = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (good - p) - 0.01 * beta
        curve = (x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(len(beta))
        beta = beta + np.linalg.solve(curve, slope)
    return beta


@dataclass
class CoTrained:
    """Bucket weights of both views for one defect, and the weights that combine them."""

    views: list[np.ndarray] = field(default_factory=list)
    combine: np.ndarray | None = None

    def inputs(self, views: list[Features]) -> np.ndarray:
        margins = []
        for seen, weights in zip(views, self.views, strict=True):
            total = seen.sums(weights)
            margins += [np.clip(total, -8, 8), np.clip(total / np.sqrt(1 + np.diff(seen.first)), -2, 2)]
        return np.stack([np.ones(len(margins[0])), *margins], axis=1)

    def score(self, views: list[Features]) -> np.ndarray:
        """The chance that a document lacks the defect; 1 if nothing was learned."""
        if self.combine is None:
            return np.ones(len(views[0].first) - 1)
        return 1 / (1 + np.exp(-np.clip(self.inputs(views) @ self.combine, -30, 30)))


def margin_steps(margins: np.ndarray) -> np.ndarray:
    """The step of each margin; steps are narrow near 0 and widen with the margin."""
    half = MARGIN_STEPS // 2
    return np.clip(np.round(64 * np.arcsinh(margins)).astype(np.int64) + half, 0, MARGIN_STEPS - 1)


def lowest(histogram: np.ndarray, n: float) -> tuple[int, float]:
    """The step up to which the lowest `n` documents reach, and the share of that step's documents among them."""
    upto = np.cumsum(histogram)
    step = min(int(np.searchsorted(upto, n)), len(histogram) - 1)
    return step, (n - upto[step] + histogram[step]) / max(histogram[step], 1)


def surest(steps: np.ndarray, draw: np.ndarray, ends: tuple[int, float, int, float]) -> tuple[np.ndarray, np.ndarray]:
    """Which documents a view is sure to be bad, and which to be good, given how far `lowest` reaches from both ends."""
    low, low_share, high, high_share = ends
    back = MARGIN_STEPS - 1 - steps
    bad = (steps < low) | ((steps == low) & (draw < low_share))
    good = (back < high) | ((back == high) & (1 - draw <= high_share))
    # A margin of 0 says nothing.
    half = MARGIN_STEPS // 2
    return bad & (steps < half), good & (steps > half)


def trust(chosen: np.ndarray, right: np.ndarray) -> float:
    """How much more often than by chance a view is right about what it chose: 0 for not at all, 1 for always."""
    chance = right.mean()
    return max(0.0, ((right[chosen].sum() + chance) / (chosen.sum() + 1) - chance) / (1 - chance))


def add_up(docs: DataFrame, size: int, count: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray:
    """The sum of `size` counts of every batch; only the sums leave the executors."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += count(batch)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["at", "n"])

    sums = docs.mapInArrow(add, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(size)
    out[sums.column("at").to_numpy()] = sums.column("n").to_numpy()
    return out


def count_surest(
    docs: DataFrame, models: dict[str, CoTrained], part: float, known: list[Features], aside: dict[str, tuple[np.ndarray, np.ndarray]]
) -> dict[str, np.ndarray]:
    """Bucket counts of the documents that each view is surest of, for the other view to learn from.

    `docs` are described documents, and `models` has a defect's name for each
    model.  A view labels up to `part` of the documents without a label.
    Counts are by view, class and bucket, and weighted by how far the view can
    be trusted on the labelled documents set aside: `known` has the features of
    all labelled ones, `aside` which were set aside and which are good.
    """
    shared = docs.sparkSession.sparkContext.broadcast({name: model.views for name, model in models.items()})

    def margins(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, list[Features], list[np.ndarray]]]:
        views = [unpacked(batch.column(c)) for c in VIEWS]
        for name, weights in shared.value.items():
            free = batch.column(name).is_null().to_numpy(zero_copy_only=False)
            yield free, views, [margin_steps(v.sums(w)) for v, w in zip(views, weights, strict=True)]

    def count_steps(batch: pa.RecordBatch) -> np.ndarray:
        return np.concatenate([np.bincount(s[free], minlength=MARGIN_STEPS) for free, _, steps in margins(batch) for s in steps])

    histograms = add_up(docs, len(models) * 2 * MARGIN_STEPS, count_steps).reshape(len(models), 2, MARGIN_STEPS)
    edges, trusted = [], []
    for (name, model), both in zip(models.items(), histograms, strict=True):
        kept, good = aside[name]
        n, share = part * both[0].sum(), good[kept].mean()
        edges.append([(*lowest(h, n * (1 - share)), *lowest(h[::-1], n * share)) for h in both])
        for view, weights, ends in zip(known, model.views, edges[-1], strict=True):
            steps = margin_steps(view.sums(weights))[kept]
            bad, fine = surest(steps, np.arange(len(steps)) * 0.618 % 1, ends)
            trusted += [trust(bad, ~good[kept]), trust(fine, good[kept])]

    def count_chosen(batch: pa.RecordBatch) -> np.ndarray:
        draw, counts = batch.column("draw").to_numpy(), []
        for (free, views, steps), ends in zip(margins(batch), edges, strict=True):
            for other, step, end in zip(reversed(views), steps, ends, strict=True):
                bad, fine = (free & x for x in surest(step, draw, end))
                counts += [count_buckets(other, bad), count_buckets(other, fine)]
        return np.concatenate(counts)

    counts = add_up(docs, len(models) * 4 * BUCKETS, count_chosen).reshape(len(models), 2, 2, BUCKETS)
    counts *= np.reshape(trusted, (len(models), 2, 2, 1))
    return {name: c[::-1] for name, c in zip(models, counts, strict=True)}


def co_train(docs: DataFrame, views: list[Features], labels: dict[str, pa.Array], rounds: int = ROUNDS) -> list[CoTrained]:
    """Train both views for each defect.

    `views` and `labels` are those of the labelled documents, `docs` all
    described ones.  Every fourth labelled document calibrates.
    """
    models = {name: CoTrained() for name in labels}
    own, aside, evidence = {}, {}, {}
    for name, label in labels.items():
        labelled = label.is_valid().to_numpy(zero_copy_only=False)
        good = label.fill_null(False).to_numpy(zero_copy_only=False)
        kept = labelled & (np.cumsum(labelled) % 4 == 0)
        known = labelled & ~kept
        if len({*good[known]}) < 2 or len({*good[kept]}) < 2:
            continue
        own[name] = np.array([[count_buckets(v, known & (good == g)) for g in (False, True)] for v in views])
        aside[name], share = (kept, good), good[known].mean()
        # Few examples can't deviate as far.
        evidence[name] = np.clip(np.sqrt(min(share, 1 - share) * known.sum()) / 4, 3, EVIDENCE)
    learning = {name: models[name] for name in own}
    taught = own
    for turn in range(rounds + 1 if own else 0):
        for name, model in learning.items():
            model.views = [learn_weights(c, evidence[name]) for c in taught[name]]
        if turn < rounds:
            surest = count_surest(docs, learning, (turn + 1) / 10, views, aside)
            # Documents labelled by a classifier count half at most, and together half as much as those labelled by people.
            taught = {name: own[name] + surest[name] * _weight(own[name], surest[name]) for name in own}
    for name, model in learning.items():
        kept, good = aside[name]
        model.combine = fit_logistic(model.inputs(views)[kept], good[kept])
    return [*models.values()]


def _weight(own: np.ndarray, surest: np.ndarray) -> np.ndarray:
    """What a document labelled by a classifier counts, for each view."""
    sizes = [c.sum(axis=(1, 2), keepdims=True) for c in (own, surest)]
    return 0.5 * np.minimum(1, sizes[0] / np.maximum(sizes[1], 1))


def packed(seen: Features) -> pa.Array:
    """The buckets of each document as 16-bit numbers in a binary column."""
    buffers = [None, pa.py_buffer((2 * seen.first).astype(np.int32)), pa.py_buffer(seen.value.astype(np.uint16))]
    return pa.Array.from_buffers(pa.binary(), len(seen.first) - 1, buffers)


def unpacked(column: pa.Array) -> Features:
    """The features in a column made by `packed`."""
    column = column.cast(pa.large_binary())
    first = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    value = np.frombuffer(data, np.uint8)[first[0] : first[-1]] if data is not None and data.size else np.zeros(0, np.uint8)
    return Features((first - first[0]) // 2, value.view(np.uint16).astype(np.int64))


def _views(batch: pa.RecordBatch) -> Iterator[tuple[int, list[Features]]]:
    """Both views of the rows of a batch (.., text, metadata codes...), block by block."""
    text = batch.schema.get_field_index("text")
    for row, data, offsets in text_blocks(batch.column(text)):
        codes = [batch.column(text + 1 + i).slice(row, len(offsets) - 1).to_numpy() for i in range(len(METADATA))]
        yield row, [word_features(data, offsets), page_features(data, offsets, codes)]


def _inputs(text_column: str) -> list[Column]:
    codes = [F.pmod(F.xxhash64(F.lit(c), F.col(c)), F.lit(4096)).alias(c) for c in METADATA[:2]]
    length = F.coalesce(F.round(4 * F.log2(F.greatest(F.col(METADATA[2]), F.lit(1)))).cast("long"), F.lit(0))
    return [F.coalesce(F.col(text_column), F.lit("")).alias("text"), *codes, length.alias(METADATA[2])]


def learn_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> list[CoTrained]:
    """A model for each defect, from at most LABELLED_ROWS labelled documents and all others.

    A label that is null says nothing about its defect.
    """
    judged = labels.select(
        F.col(id_column).alias("id"), (F.col("quality") == 1).alias("fine"), (F.col("toxic") == 0).alias("harmless")
    ).where("id is not null and (fine is not null or harmless is not null)")
    judged = judged.dropDuplicates(["id"]).orderBy(F.xxhash64("id")).limit(LABELLED_ROWS)
    # Between 0 and 1; chooses among documents of which a view is equally sure.
    draw = (F.pmod(F.xxhash64(F.lit("draw"), id_column, text_column), F.lit(1_000_000)) / 1_000_000).alias("draw")
    joined = (
        docs.select(F.col(id_column).alias("id"), draw, *_inputs(text_column))
        .join(F.broadcast(judged), "id", "left")
        .select("id", "fine", "harmless", "draw", "text", *METADATA)
    )

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, views in _views(batch):
                own = [batch.column(i).slice(row, len(views[0].first) - 1) for i in range(4)]
                yield pa.RecordBatch.from_arrays([*own, *map(packed, views)], names=["id", "fine", "harmless", "draw", *VIEWS])

    kind = joined.schema["id"].dataType.simpleString()
    columns = f"id {kind}, fine boolean, harmless boolean, draw double, words binary, page binary"
    described = stored(joined.mapInArrow(describe, columns), "features")
    table = described.where("fine is not null or harmless is not null").toArrow().sort_by("id")
    views = [unpacked(table.column(name).combine_chunks()) for name in VIEWS]
    return co_train(described, views, {name: table.column(name).combine_chunks() for name in ("fine", "harmless")})


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    least: float = 0.5,
    carried: tuple[str, ...] = (),
) -> DataFrame:
    """The id, score (the chance that a document has no defect) and whether it is accepted, for every row.

    `docs` has columns lang, source and n_chars; `labels` has quality and
    toxic for some ids.  Nulls in any of them, and empty texts, are features
    like others.  Repeated rows score alike.  A defect of which the
    labels have no examples, or nothing else, isn't looked for.  `carried`
    names other columns to return as well.
    """
    models = docs.sparkSession.sparkContext.broadcast(learn_quality(docs, labels, id_column, text_column))
    schema = T.StructType(
        [docs.schema[id_column], T.StructField("score", T.DoubleType()), T.StructField("accepted", T.BooleanType())]
        + [docs.schema[c] for c in carried]
    )

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, views in _views(batch):
                chance = np.prod([model.score(views) for model in models.value], axis=0)
                own, *others = (batch.column(i).slice(row, len(chance)) for i in range(1 + len(carried)))
                columns = [own, pa.array(chance), pa.array(chance >= least), *others]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return docs.select(id_column, *carried, *_inputs(text_column)).mapInArrow(score, schema)


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """The quality of every document, learned from the labelled ones."""
    return score_quality(read_table(spark, base, "documents"), read_table(spark, base, "labels"))
