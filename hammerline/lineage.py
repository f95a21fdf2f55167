"""Cutting lineage where one intermediate result feeds several outputs."""

from pyspark.sql import DataFrame

from hammerline.config import shared_dir


def materialize(df: DataFrame) -> DataFrame:
    """Reliable checkpoint to the cluster's shared checkpoint folder.

    Used where a result with large rule expressions is filtered or reused:
    the rules run once, the optimizer does not inline them into every
    downstream filter, and a lost executor recomputes nothing upstream.
    The folder is the one :func:`hammerline.config.shared_dir` names.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
