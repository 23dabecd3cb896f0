"""Feature, sampling and rule-mining jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from flowcube import config
from flowcube.functions import rule_label
from flowcube.operators import features as FT
from flowcube.operators import mining
from flowcube.operators import olap
from flowcube.operators.quantiles import approx_quantiles, quantile_map
from flowcube.operators.sampling import sample_exact as _sample_exact
from flowcube.operators.sampling import stratified_split as _stratified_split
from flowcube.plans.flows import FLOW_ATTRIBUTES_SQL, flows_with_attributes
from flowcube.plans.olap import ATTACK_SERIES_SQL
from flowcube.sources.models import ModelStore

IMPUTED_COLUMNS = ["record_id"] + config.FEATURES


def imputed_flows(spark: SparkSession, base: str, store: bool = True) -> DataFrame:
    """Clean flows with non-finite features replaced by finite medians (plus is_attack)."""
    flows = flows_with_attributes(spark, base)
    return FT.impute_non_finite(flows, feature_medians(spark, base, flows, store))


def feature_medians(spark: SparkSession, base: str, flows: DataFrame, store: bool = True) -> dict:
    """The stored medians of the present flows; computed, and stored, if there are none."""
    models = ModelStore.for_data(spark, base)
    if models.has_table("feature_medians"):
        return models.load_params("feature_medians")
    medians = quantile_map(flows, config.FEATURES, 0.5, finite_only=True)
    if store:
        models.save_params("feature_medians", medians)
    return medians


def impute_feature_medians(spark, base):
    return imputed_flows(spark, base).select(*IMPUTED_COLUMNS)


def standardized_flows(spark: SparkSession, base: str, store: bool = True) -> DataFrame:
    imputed = imputed_flows(spark, base, store)
    params = FT.scaler_params(imputed)
    if store:
        ModelStore.for_data(spark, base).save_params(
            "scaler", {c: [mu, sd] for c, (mu, sd) in params.items()}
        )
    return FT.standardize(imputed, params, keep=("record_id", "is_attack"))


def standardize_features(spark, base):
    return standardized_flows(spark, base).select(*IMPUTED_COLUMNS)


def approx_feature_medians(spark, base, rank_error=0.001):
    return approx_quantiles(flows_with_attributes(spark, base), config.FEATURES, 0.5, rank_error)


def discretized(flows: DataFrame) -> DataFrame:
    medians = quantile_map(flows, FT.MEDIAN_FEATURES, 0.5)
    return FT.discretize(flows, medians)


def discretize_flows(spark, base):
    return discretized(flows_with_attributes(spark, base))


def sample_exact(spark, base, k=50000, seed=config.SEED):
    return _sample_exact(flows_with_attributes(spark, base).select("record_id"), k, seed)


def stratified_split(spark, base, test_fraction=0.2, seed=config.SEED):
    flows = flows_with_attributes(spark, base).select("record_id", "is_attack")
    return _stratified_split(flows, "is_attack", test_fraction, seed)


def attack_series(spark, base):
    return olap.attack_series(flows_with_attributes(spark, base))


def holdout(series: DataFrame, test_buckets: int = 12, keys=()) -> DataFrame:
    """Mark the last `test_buckets` buckets of each series 'test', the rest 'train'.

    A series has one row per 5-minute step of its time span, so each
    window partition is bounded by the span.
    """
    w = Window.partitionBy(*keys).orderBy(F.desc("time_bucket")) if keys else Window.orderBy(
        F.desc("time_bucket")
    )
    return series.withColumn(
        "split",
        F.when(F.row_number().over(w) <= test_buckets, F.lit("test")).otherwise(F.lit("train")),
    )


def temporal_holdout(spark, base, test_buckets=12):
    return holdout(attack_series(spark, base), test_buckets).orderBy("time_bucket")


def frequent_itemsets(spark, base, min_support=0.1, max_len=4):
    return mining.frequent_itemsets(discretize_flows(spark, base), min_support, max_len)


def association_rules(spark, base, min_support=0.1, max_len=4, min_confidence=0.7):
    return mining.association_rules(frequent_itemsets(spark, base, min_support, max_len), min_confidence)


def attack_signatures(spark: SparkSession, base: str, store: bool = True) -> DataFrame:
    """Attack rules ranked by lift; stored, and returned from the store (no recompute)."""
    sigs = mining.signatures(association_rules(spark, base))
    if not store:
        return sigs.orderBy("rank")
    models = ModelStore.for_data(spark, base)
    models.save_table("attack_rules", sigs)
    return models.load_table("attack_rules").orderBy("rank")


def saved_attack_rules(spark: SparkSession, base: str) -> DataFrame:
    """The attack rules as stored; mined only if none are stored for the present flows."""
    models = ModelStore.for_data(spark, base)
    if not models.has_table("attack_rules"):
        return attack_signatures(spark, base)
    return models.load_table("attack_rules").orderBy("rank")


def top_signatures(spark, base, k=10):
    return (
        saved_attack_rules(spark, base).filter(F.col("rank") <= k)
        .select(
            "rank", rule_label("antecedents").alias("rule_label"), "consequents",
            "support", "confidence", "lift",
        )
        .orderBy("rank")
    )


def attack_signatures_on_sample(spark, base, k=50000, seed=config.SEED):
    """Draw k flows, take medians on the sample, then mine attack rules from it."""
    flows = flows_with_attributes(spark, base)
    ids = _sample_exact(flows.select("record_id"), k, seed)
    sample = flows.join(ids, "record_id", "left_semi")
    sets = mining.frequent_itemsets(discretized(sample), 0.1, 4)
    return mining.signatures(mining.association_rules(sets, 0.7)).orderBy("rank")


# --- SQL self-checks (DuckDB dialect) ---

_FINITE = "x > '-Infinity'::DOUBLE AND x < 'Infinity'::DOUBLE"


def _median_sql(col: str, finite: bool) -> str:
    cond = _FINITE.replace("x", col) if finite else "TRUE"
    return f"(SELECT quantile_cont({col}, 0.5) FROM ({FLOW_ATTRIBUTES_SQL}) WHERE {cond})"


IMPUTED_FEATURES_SQL = "SELECT record_id, " + ", ".join(
    (
        f"CASE WHEN {c} IN ('Infinity'::DOUBLE, '-Infinity'::DOUBLE) THEN {_median_sql(c, True)} ELSE {c} END AS {c}"
        if c in config.DOUBLE_FEATURES
        else c
    )
    for c in config.FEATURES
) + f" FROM ({FLOW_ATTRIBUTES_SQL})"

FLOW_ITEMS_SQL = f"""
SELECT record_id, list_filter([
  CASE WHEN syn_count > 0 THEN 'high_SYN' END,
  CASE WHEN ack_count = 0 THEN 'low_ACK' END,
  CASE WHEN packets_per_sec > {_median_sql('packets_per_sec', False)} THEN 'high_pkt_rate' END,
  CASE WHEN pkt_len_mean < {_median_sql('pkt_len_mean', False)} THEN 'small_packets' END,
  CASE WHEN flow_duration < {_median_sql('flow_duration', False)} THEN 'short_duration' END,
  CASE WHEN bytes_per_sec < {_median_sql('bytes_per_sec', False)} THEN 'low_bytes' END,
  CASE WHEN fwd_packets > {_median_sql('fwd_packets', False)} THEN 'high_fwd_pkts' END,
  CASE WHEN is_attack = 1 THEN 'ATTACK' END], lambda x: x IS NOT NULL) AS items
FROM ({FLOW_ATTRIBUTES_SQL})
"""

_ITEMS8 = "['ATTACK', 'high_SYN', 'high_fwd_pkts', 'high_pkt_rate', 'low_ACK', 'low_bytes', 'short_duration', 'small_packets']"

FREQUENT_ITEMSETS_SQL = f"""
WITH t AS ({FLOW_ITEMS_SQL}),
n AS (SELECT count(*) AS n FROM t),
m AS (SELECT range AS mask FROM range(1, 256) WHERE bit_count(range::INTEGER) <= 4),
c AS (SELECT list_filter({_ITEMS8}, lambda x, i: (mask >> (i - 1)) & 1 = 1) AS items FROM m)
SELECT c.items, CAST(len(c.items) AS INTEGER) AS size,
  (SELECT count(*) FROM t WHERE list_has_all(t.items, c.items)) / n.n AS support
FROM c, n
WHERE (SELECT count(*) FROM t WHERE list_has_all(t.items, c.items)) / n.n >= 0.1
"""

ASSOCIATION_RULES_SQL = f"""
WITH f AS ({FREQUENT_ITEMSETS_SQL}),
s AS (SELECT f.items AS s_items, f.support, range AS mask FROM f, range(1, 16)
      WHERE f.size >= 2 AND range < (1 << f.size) - 1),
r AS (SELECT s_items, support,
        list_filter(s_items, lambda x, i: (mask >> (i - 1)) & 1 = 1) AS antecedents,
        list_filter(s_items, lambda x, i: (mask >> (i - 1)) & 1 = 0) AS consequents FROM s)
SELECT r.antecedents, r.consequents, a.support AS antecedent_support, c.support AS consequent_support,
  r.support, r.support / a.support AS confidence,
  r.support / a.support / c.support AS lift,
  r.support - a.support * c.support AS leverage,
  CASE WHEN r.support / a.support >= 1.0 THEN 'Infinity'::DOUBLE
       ELSE (1.0 - c.support) / (1.0 - r.support / a.support) END AS conviction
FROM r JOIN f a ON a.items = r.antecedents JOIN f c ON c.items = r.consequents
WHERE r.support / a.support >= 0.7
"""

ATTACK_SIGNATURES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY lift DESC, array_to_string(antecedents, ','),
                                        array_to_string(consequents, ',')) AS INTEGER) AS rank, *
FROM ({ASSOCIATION_RULES_SQL}) WHERE list_contains(consequents, 'ATTACK')
"""

TOP_SIGNATURES_SQL = f"""
SELECT rank, array_to_string(antecedents, ' + ') AS rule_label, consequents, support, confidence, lift
FROM ({ATTACK_SIGNATURES_SQL}) WHERE rank <= 10
"""

TEMPORAL_HOLDOUT_SQL = f"""
SELECT time_bucket, attack_count,
  CASE WHEN row_number() OVER (ORDER BY time_bucket DESC) <= 12 THEN 'test' ELSE 'train' END AS split
FROM ({ATTACK_SERIES_SQL})
"""
