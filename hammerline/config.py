"""Site settings and the session settings every job relies on."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Sites:
    """Names and hosts of the two auction sites.

    ``html`` serves rendered listing pages and a paged JSON feed of items;
    ``json`` serves one JSON document per listing and a paged feed of auctions.
    """

    html: str = "gavelworks"
    html_host: str = "gavelworks.example"
    json: str = "bidhaven"
    json_host: str = "bidhaven.example"

    @property
    def html_base(self) -> str:
        return f"https://{self.html_host}"

    def html_listing_prefix(self) -> str:
        return f"https://{self.html_host}/listing/"

    def json_listing_prefix(self) -> str:
        return f"https://{self.json_host}/auctions/"

    @property
    def both(self) -> tuple[str, str]:
        return (self.html, self.json)


DEFAULT_SITES = Sites()

# Settings the jobs depend on for correct results, independent of cluster size.
_REQUIRED = {
    # All timestamps are UTC instants and dates are computed in UTC by default.
    "spark.sql.session.timeZone": "UTC",
    # A repeated key inside a JSON object keeps its last value, as JSON readers do.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Settings that matter for performance at scale; only applied when unset.
_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Pages go to Python in batches of few bytes, so a worker's memory does not grow with the table.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the session settings the jobs need; safe to call repeatedly."""
    for key, value in _REQUIRED.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    for key, value in _DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and published tables.

    ``spark.checkpoint.dir`` (or the context's checkpoint folder) when set;
    otherwise, with a local master only, a folder under the session's warehouse
    directory, which is also registered as the checkpoint folder so that
    ``DataFrame.checkpoint`` works. On a cluster an unset folder is an error: the
    warehouse may be on one machine's disk.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        path = f"{warehouse}/_hammerline"
        spark.sparkContext.setCheckpointDir(f"{path}/checkpoints")
    return path.rstrip("/")
