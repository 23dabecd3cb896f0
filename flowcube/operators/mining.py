"""Frequent item sets and association rules over item transactions.

Transactions are first collapsed to their distinct item sets with a count
(a hash aggregate with map-side combine), so the subset enumeration below
runs once per distinct transaction, not once per flow.  The number of
subsets of one transaction is bounded by the transaction length and the
maximum set size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RULE_COLUMNS = [
    "antecedents", "consequents", "antecedent_support", "consequent_support",
    "support", "confidence", "lift", "leverage", "conviction",
]


def subsets(items, max_len: int = 64, proper: bool = False):
    """Array of the nonempty subsets (of at most max_len items) of an item array."""
    items = F.col(items) if isinstance(items, str) else items
    k = F.size(items)
    top = F.pow(F.lit(2), k).cast("long") - (2 if proper else 1)
    masks = F.filter(
        F.sequence(F.lit(1).cast("long"), F.greatest(top, F.lit(1).cast("long"))),
        lambda m: (F.bit_count(m) <= max_len) & (m <= top),
    )
    return F.transform(
        masks,
        lambda m: F.filter(
            items, lambda x, i: m.bitwiseAND(F.pow(F.lit(2), i).cast("long")) != 0
        ),
    )


def frequent_itemsets(
    transactions: DataFrame, min_support: float = 0.1, max_len: int = 4, items: str = "items"
) -> DataFrame:
    """(items, size, support) of every item set with support >= min_support."""
    distinct = transactions.groupBy(F.array_sort(F.array_distinct(F.col(items))).alias("__t")).agg(
        F.count(F.lit(1)).alias("__n")
    )
    counted = (
        distinct.select("__n", F.explode(subsets(F.col("__t"), max_len)).alias("items"))
        .groupBy("items")
        .agg(F.sum("__n").alias("__count"))
    )
    n = transactions.count()
    if n == 0:
        return counted.select("items", F.lit(0).alias("size"), F.lit(0.0).alias("support")).limit(0)
    return (
        counted.withColumn("support", F.col("__count") / F.lit(float(n)))
        .filter(F.col("support") >= F.lit(min_support))
        .select("items", F.size("items").alias("size"), "support")
    )


def association_rules(itemsets: DataFrame, min_confidence: float = 0.7) -> DataFrame:
    """Every rule A -> S minus A of a frequent S with confidence >= min_confidence.

    Consequents may hold several items.  Supports of the two sides come from
    the item-set table itself (both sides of a frequent set are frequent).
    """
    sets = itemsets.filter(F.col("size") >= 2).select(
        F.col("items").alias("__s"), F.col("support").alias("support")
    )
    splits = sets.select(
        "__s", "support", F.explode(subsets(F.col("__s"), 64, proper=True)).alias("antecedents")
    ).withColumn("consequents", F.array_except("__s", "antecedents"))
    sup = itemsets.select("items", "support")
    a = sup.select(F.col("items").alias("antecedents"), F.col("support").alias("antecedent_support"))
    c = sup.select(F.col("items").alias("consequents"), F.col("support").alias("consequent_support"))
    rules = splits.join(a, "antecedents").join(c, "consequents")
    conf = F.col("support") / F.col("antecedent_support")
    return (
        rules.withColumn("confidence", conf)
        .filter(F.col("confidence") >= F.lit(min_confidence))
        .withColumn("lift", F.col("confidence") / F.col("consequent_support"))
        .withColumn(
            "leverage", F.col("support") - F.col("antecedent_support") * F.col("consequent_support")
        )
        .withColumn(
            "conviction",
            F.when(F.col("confidence") >= 1.0, F.lit(float("inf"))).otherwise(
                (F.lit(1.0) - F.col("consequent_support")) / (F.lit(1.0) - F.col("confidence"))
            ),
        )
        .select(*RULE_COLUMNS)
    )


def signatures(rules: DataFrame, target: str = "ATTACK") -> DataFrame:
    """Rules whose consequent contains `target`, ranked by lift.

    The rule table is bounded by the item-set table (itself bounded by the
    item vocabulary and the maximum set size), so one ordered window is
    bounded too.
    """
    hits = rules.filter(F.array_contains("consequents", target))
    w = Window.orderBy(
        F.desc("lift"), F.array_join("antecedents", ","), F.array_join("consequents", ",")
    )
    return hits.withColumn("rank", F.row_number().over(w)).select("rank", *RULE_COLUMNS)
