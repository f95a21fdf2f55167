"""Stored documents, kept apart from the table that says what is stored."""

from __future__ import annotations

from typing import Optional

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hammerline.plans.workspace import Workspace
from hammerline.schemas import KEY
from hammerline.sources.keyfilter import likely_rows


class StoredDocuments:
    """One site's raw table as ``keys``, a narrow table with all columns but the document,
    and the parts that hold the documents.

    An ingest writes the documents it accepts as a new part and a new table of keys, in which
    ``part`` names the part with each key's latest document: '' for the starting snapshot, else
    the folder of the stage that stored it. Documents stored before are neither read nor
    written again.
    """

    def __init__(self, snapshot: DataFrame, payload: str):
        self._snapshot, self._payload = snapshot, payload
        self.keys = snapshot.select("id", *KEY, "url", F.lit("").alias("part"), "created_at", "processed")

    @staticmethod
    def part_name(ws: Workspace, stage: str) -> str:
        return f"{ws.root}/{stage}"

    def rows(self, keys: Optional[DataFrame] = None) -> DataFrame:
        """The raw table with its documents; only ``keys`` (rows of the table of keys), if given."""
        spark = self._snapshot.sparkSession
        wanted = self.keys if keys is None else keys
        documents = self._snapshot.select(*KEY, F.lit("").alias("part"), self._payload)
        # One name for every run that stored something.
        names = [row.part for row in wanted.where("part <> ''").select("part").distinct().collect()]
        for name in names:
            root, _, stage = name.rpartition("/")
            part = Workspace(spark, root).read(stage, "documents")
            documents = documents.unionByName(part.select(*KEY, F.lit(name).alias("part"), F.col("document").alias(self._payload)))
        if keys is not None:
            documents = likely_rows(documents, keys, [*KEY, "part"])
        found = wanted.join(documents, [*KEY, "part"])
        return found.select("id", *KEY, "url", self._payload, "created_at", "processed")
