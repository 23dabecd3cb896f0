"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Strict rules find what stands alone.  They miss numbers that run into their
neighbours, such as a phone number followed by a card number.  So generators
also propose every span that could be personal data, overlapping ones too.
Boosted trees judge the proposals by their form and surroundings, and a
threshold for each kind, set on documents held out, selects those to redact.
Everything is a DataFrame expression; no text leaves the JVM.
"""

from __future__ import annotations


from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowcube.llm.tables import read_table, stored

KINDS = ("email", "ip", "card", "phone")
# Proposals of known truth that the trees learn from, at most so many of each class.
LABELLED_PROPOSALS = 10_000
# Share of selected proposals that must be right, among held-out ones of a kind.
PRECISION = 0.99
TREES = 10
CONTEXT = 24

# The strict rule of each kind.  Look-behinds only skip starts that an earlier match would cover.
RULES = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){11,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Further spans that may be personal data: (kind, pattern).
PROPOSALS = (
    ("email", r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++(?: ?[(\[]at[)\]] ?|@)[A-Za-z0-9-]++(?:(?: ?[(\[]dot[)\]] ?|\.)[A-Za-z0-9-]++)++"),
    ("ip", r"(?<![0-9])[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}(?![0-9])"),
    ("card", r"(?<![0-9])[0-9]{6,24}(?![0-9])"),
    ("card", r"(?<![0-9])[0-9]{4}([\x20-])[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9])"),
    ("phone", r"(?<![0-9])(?:\+?[0-9]{1,3}[\x20.-]?)?\(?[0-9]{3}\)?[\x20.-]?[0-9]{3}[\x20.-]?[0-9]{4}(?![0-9])"),
    ("phone", r"(?<![0-9])[0-9]{2,4}(?:[.-][0-9]{2,4}){2,3}(?![0-9])"),
)
_CONTACT_WORDS = r"(?i)\b(?:phone|tel|call|fax|mobile|card|visa|iban|mail|contact|address|host)\b"
_CODE_WORDS = r"(?i)\b(?:token|key|secret|password|version|isbn|order|id|hash)\b"
_MARK = "\x01"


def _pieces(text: Column, pattern: str) -> Column:
    """What is between matches and the matches, in turn, each with its length and edges."""
    # The mark itself can't be part of a match, so another control character may stand for it.
    marked = F.regexp_replace(F.translate(text, _MARK, "\x02"), f"({pattern})".replace("\\1", "\\2"), f"{_MARK}$1{_MARK}")

    def describe(piece: Column, i: Column) -> Column:
        return F.struct(
            F.length(piece).alias("length"),
            F.when(i % 2 == 1, piece).alias("match"),
            F.when(i % 2 == 0, F.right(piece, F.lit(CONTEXT))).alias("ending"),
            F.when(i % 2 == 0, F.left(piece, F.lit(CONTEXT))).alias("opening"),
        )

    return F.transform(F.split(marked, _MARK), describe)


def find_candidates(texts: DataFrame) -> DataFrame:
    """Matches of all rules and proposals, for rows of (row, found).

    Returns row, kind, strict (found by a rule), start and end in characters,
    the match, and the characters before and after it.
    """
    lists = texts.select("row", F.explode("found").alias("list"))
    pieces = lists.select("row", "list.kind", "list.source", F.posexplode("list.pieces").alias("position", "piece"))
    own = Window.partitionBy("row", "source").orderBy("position")
    end = F.sum("piece.length").over(own)
    return (
        pieces.repartition("row")
        .select(
            *("row", "kind", "position", "piece.match"),
            (F.col("source") < len(RULES)).alias("strict"),
            (end - F.col("piece.length")).alias("start"),
            end.alias("end"),
            F.lag("piece.ending").over(own).alias("before"),
            F.lead("piece.opening").over(own).alias("after"),
        )
        .where("match is not null")
        .drop("position")
    )


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits ends in its check digit: every second one from the right counts double."""

    def value(digit: Column, i: Column) -> Column:
        once = digit.cast("int")
        return F.when(i % 2 == 0, once).otherwise(once * 2 % 10 + (once >= 5).cast("int"))

    values = F.transform(F.split(F.reverse(digits), ""), value)
    return F.aggregate(values, F.lit(0), lambda total, d: total + d) % 10 == 0


def is_plausible(kind: Column, match: Column) -> Column:
    """The conditions on a match of each kind: parts up to 255, 12 to 19 digits with a check digit, 9 to 15 digits."""
    digits = F.regexp_replace(match, "[^0-9]", "")
    part = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})"
    return (
        F.when(kind == "ip", match.rlike(rf"^{part}(?:\.{part}){{3}}$"))
        .when(kind == "card", F.when(F.length(digits).between(12, 19), passes_luhn(digits)).otherwise(False))
        .when(kind == "phone", F.length(digits).between(9, 15))
        .otherwise(True)
    )


def describe_proposals() -> dict[str, Column]:
    """What the trees see of a proposal: its form and its surroundings."""
    before, after = (F.coalesce(c, F.lit("")) for c in ("before", "after"))
    digits = F.regexp_replace("match", "[^0-9]", "")
    return {f"is_{kind}": F.col("kind") == kind for kind in KINDS} | {
        "plausible": F.col("plausible"),
        "length": F.length("match"),
        "digits": F.length(digits),
        "separators": F.length(F.regexp_replace("match", r"[^\x20().-]", "")),
        "groups": F.size(F.split("match", r"[^0-9]+")),
        "different_digits": F.size(F.array_distinct(F.split(digits, ""))),
        "joined_before": before.rlike(r"[A-Za-z0-9_]$"),
        "joined_after": after.rlike(r"^[A-Za-z0-9_]"),
        "assigned": before.rlike(r"""[=:]\s*["']?\w*$"""),
        "number_before": before.rlike(r"[0-9][\x20().-]*$"),
        "number_after": after.rlike(r"^[\x20().-]*[0-9]"),
        "contact_word": before.rlike(_CONTACT_WORDS),
        "code_word": before.rlike(_CODE_WORDS),
    }


def judge_by_rules(candidates: DataFrame) -> DataFrame:
    """Add plausible, accepted (a strict match that is plausible), clear (overlaps none of those), and truth.

    Truth is known for proposals that rules can judge: 1 if a rule accepts the
    very span, 0 if it is implausible or overlaps another one's accepted span,
    else null.
    """
    judged = candidates.withColumn("plausible", is_plausible(F.col("kind"), F.col("match")))
    judged = judged.withColumn("accepted", F.col("strict") & F.col("plausible"))
    upward = Window.partitionBy("row").orderBy("start").rangeBetween(Window.unboundedPreceding, 0)
    downward = Window.partitionBy("row").orderBy(F.desc("start")).rangeBetween(Window.unboundedPreceding, 0)
    same = Window.partitionBy("row", "kind", "start", "end")
    reached = F.max(F.when(F.col("accepted"), F.col("end"))).over(upward)
    following = F.min(F.when(F.col("accepted"), F.col("start"))).over(downward)
    judged = judged.withColumn("overlaps", F.coalesce(reached > F.col("start"), F.lit(False)) | F.coalesce(following < F.col("end"), F.lit(False)))
    judged = judged.withColumn("equal", F.max(F.col("accepted").cast("int")).over(same) == 1)
    truth = F.when(F.col("equal"), 1.0).when(F.col("overlaps") | ~F.col("plausible"), 0.0)
    return judged.select("*", (~F.col("overlaps")).alias("clear"), F.when(~F.col("strict"), truth).alias("truth")).drop("overlaps", "equal")


def select_proposals(judged: DataFrame) -> DataFrame:
    """Proposals, apart from accepted spans, that the trees find to be personal data: (row, kind, start, end)."""
    proposals = judged.where("not strict")
    features = describe_proposals()
    numbers = [value.cast("double").alias(name) for name, value in features.items()]
    proposals = proposals.select("row", "kind", "start", "end", "clear", "truth", *numbers)
    proposals = VectorAssembler(inputCols=list(features), outputCol="features").transform(proposals)
    order = F.xxhash64("row", "kind", "start", "end")
    held_out = F.pmod(F.xxhash64("row"), F.lit(4)) == 0
    none = proposals.select("row", "kind", "start", "end").where("false")
    known = proposals.where("truth is not null").select("row", "kind", "truth", "features", order.alias("order"))
    samples = [known.where((F.col("truth") == truth) & ~held_out).orderBy("order").limit(LABELLED_PROPOSALS) for truth in (0.0, 1.0)]
    training = stored(samples[0].unionAll(samples[1]), "labelled-proposals")
    if training.select("truth").distinct().count() < 2:
        return none
    model = GBTClassifier(labelCol="truth", maxIter=TREES, maxDepth=3, seed=1).fit(training)

    def scored(rows: DataFrame) -> DataFrame:
        return model.transform(rows).withColumn("score", F.round(vector_to_array("probability")[1], 3))

    by_score = scored(known.where(held_out)).groupBy("kind", "score").agg(F.sum("truth").alias("right"), F.count("*").alias("n"))
    # There are at most 1001 scores for each kind.
    from_here = Window.partitionBy("kind").orderBy(F.desc("score"))
    reliable = by_score.select("kind", "score", (F.sum("right").over(from_here) / F.sum("n").over(from_here)).alias("precision"))
    thresholds = reliable.where(F.col("precision") >= PRECISION).groupBy("kind").agg(F.min("score").alias("threshold"))
    chosen = scored(proposals.where("clear")).join(F.broadcast(thresholds), "kind").where("score >= threshold")
    return chosen.select("row", "kind", "start", "end").distinct()


def _span_list(spans: str) -> Column:
    """Spans as text, by start and then by kind: kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    ordered = F.array_sort(F.coalesce(F.col(spans), F.array().cast("array<struct<start:bigint,kind:int,end:bigint>>")))
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Spans of personal data in every text.

    Returns a row for each input row: the id; n_email, n_ip, n_card and n_phone, the
    spans that the strict rules accept; base_spans, a list of these; and spans,
    the same with the further ones that the trees select, which overlap none of
    the former.  A list is text such as "email:3:20,ip:31:40", by start, in
    characters, ends exclusive.  Null text is empty.  Ids may be null or repeated;
    other columns aren't read.  Where there is nothing to learn from, only the
    rules decide.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    patterns = [*RULES.items(), *PROPOSALS]
    lists = []
    for source, (kind, pattern) in enumerate(patterns):
        pieces = F.when(text.rlike(pattern), _pieces(text, pattern))
        lists.append(F.struct(F.lit(kind).alias("kind"), F.lit(source).alias("source"), pieces.alias("pieces")))
    found = F.filter(F.array(*lists), lambda x: F.size(x["pieces"]) > 1)
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"), found.alias("found"))
    texts = stored(texts, "candidates")
    judged = stored(judge_by_rules(find_candidates(texts.where(F.size("found") > 0))), "judged-candidates")

    accepted = judged.where("accepted").select("row", "kind", "start", "end", F.lit(True).alias("base"))
    spans = accepted.unionByName(select_proposals(judged).withColumn("base", F.lit(False)))
    place = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int") - 1
    span = F.struct("start", place.alias("kind"), "end")
    counts = [F.count_if(F.col("base") & (F.col("kind") == kind)).alias(f"n_{kind}") for kind in KINDS]
    lists = [F.collect_list(F.when(F.col("base"), span)).alias("base_list"), F.collect_list(span).alias("all_list")]
    placed = texts.select("row", "id").join(spans.groupBy("row").agg(*counts, *lists), "row", "left")
    numbers = [F.coalesce(f"n_{kind}", F.lit(0)).alias(f"n_{kind}") for kind in KINDS]
    return placed.select(F.col("id").alias(id_column), *numbers, _span_list("base_list").alias("base_spans"), _span_list("all_list").alias("spans"))


def personal_data_in_documents(spark: SparkSession, base: str) -> DataFrame:
    """Personal data in every document, with a digest of the spans that strict rules find."""
    found = find_personal_data(read_table(spark, base, "documents"))
    digest = F.sha2(F.col("base_spans").cast("binary"), 256).alias("base_sha256")
    return found.select("doc_id", *(f"n_{kind}" for kind in KINDS), digest, "spans")
