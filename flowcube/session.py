"""Session settings the jobs rely on."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every session running these jobs should carry: UTC session time
# (timestamps are zone-less), adaptive execution with skew-join splitting,
# and Arrow for the few pandas-based steps.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def local_session(
    cores: int = 8,
    shuffle_partitions: int = 8,
    app: str = "flowcube",
    checkpoint_dir: str | None = None,
) -> SparkSession:
    """A local session for development and tests (no web UI).

    `checkpoint_dir` becomes the shared folder for checkpoints and stored
    tables (``spark.checkpoint.dir``); leave it out to keep the default.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return builder.getOrCreate()
