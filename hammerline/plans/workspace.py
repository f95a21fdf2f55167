"""Where jobs write new table states, and how a state is published.

Every attempt at a stage writes each of its tables to a new folder; nothing is
ever written over or removed. A stage is published by making an empty
marker folder after all of its tables are complete, so a job stopped at any
point leaves either the earlier state or the complete new one visible. A
rerun with the same parameters finds published stages and reads their
tables instead of recomputing them, which makes every stage safe to repeat.
"""

from __future__ import annotations

import uuid
from typing import Callable, Dict, Optional

from pyspark.sql import DataFrame, SparkSession

from hammerline.schemas import TABLES


class Workspace:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    # -- file system helpers (Hadoop API, so any cluster file system works)
    def _fs(self, path: str):
        p = self._Path(path)
        return p.getFileSystem(self._conf), p

    def _write_marker(self, path: str) -> None:
        fs, p = self._fs(path)
        fs.mkdirs(p)

    def _attempt(self, stage: str) -> Optional[str]:
        """The published attempt at a stage, named by its marker, an empty folder."""
        fs, p = self._fs(f"{self.root}/{stage}/_published")
        return min((f.getPath().getName() for f in fs.listStatus(p)), default=None) if fs.exists(p) else None

    def table_path(self, stage: str, name: str) -> str:
        return f"{self.root}/{stage}/{self._attempt(stage)}/{name}"

    def done(self, stage: str) -> bool:
        return self._attempt(stage) is not None

    def read(self, stage: str, name: str) -> DataFrame:
        path = self.table_path(stage, name)
        schema = TABLES.get(name)
        reader = self.spark.read
        if schema is not None:
            return reader.schema(schema).parquet(path).select(*schema.fieldNames())
        return reader.parquet(path)

    def run_stage(
        self,
        stage: str,
        build: Callable[[], Dict[str, DataFrame]],
        order: Optional[list] = None,
    ) -> Dict[str, DataFrame]:
        """Compute and write a stage's tables, in ``order``, unless already published.

        ``build`` returns lazily planned DataFrames; each is written to its own
        folder (what an attempt that stopped has written is left alone), and
        the stage marker is written last. Returns the tables read back.
        """
        if not self.done(stage):
            frames, attempt = build(), uuid.uuid4().hex
            for name in order or list(frames):
                frames[name].write.parquet(f"{self.root}/{stage}/{attempt}/{name}")
            self._write_marker(f"{self.root}/{stage}/_published/{attempt}")
        return _Lazy(self, stage)


class _Lazy(dict):
    """Stage outputs, read back from storage on first access."""

    def __init__(self, ws: Workspace, stage: str):
        super().__init__()
        self.ws, self.stage = ws, stage

    def __missing__(self, name):
        df = self.ws.read(self.stage, name)
        self[name] = df
        return df
