"""A lasting table that grows by parts, such as the batches of a stream or the runs of a job."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MOST_PARTS = 16
_MERGED = "merged="


class PartStore:
    """Parts in one folder each. Only committed ones count, so a stopped write leaves nothing behind that is read.

    When more than ``most`` parts have gathered, ``merge`` stores what still counts of them as one table, which stands for them from
    then on. So a read opens a bounded number of parts, however many there have been. Merged parts that this object wrote are deleted
    at the next merge, when no reader should need them any more; those of earlier runs stay, unread.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, most: int = MOST_PARTS):
        self.spark, self.root, self.schema, self.most = spark, root.rstrip("/"), schema, most
        self._own: list[str] = []
        self._replaced: list[str] = []

    def _path(self, name: str):
        return self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}" if name else self.root)

    def committed(self) -> list[str]:
        """Names of all committed parts and merged tables."""
        folder = self._path("")
        files = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        found = [s.getPath().getName() for s in files.listStatus(folder) if s.isDirectory()] if files.exists(folder) else []
        return sorted(n for n in found if files.exists(self._path(f"{n}/covers/_SUCCESS" if n.startswith(_MERGED) else f"{n}/_SUCCESS")))

    def live(self) -> list[str]:
        """Folders that hold all rows: the merged table that covers most parts, and the parts since then."""
        names = self.committed()
        merged = [n for n in names if n.startswith(_MERGED)][-1:]
        covered = {r["value"] for n in merged for r in self.spark.read.text(f"{self.root}/{n}/covers").collect()}
        return [f"{n}/rows" for n in merged] + [n for n in names if not n.startswith(_MERGED) and n not in covered]

    def rows(self) -> DataFrame:
        paths = [f"{self.root}/{n}" for n in self.live()]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def write(self, rows: DataFrame, name: str) -> DataFrame:
        """Store a part; one of the same name, left by an attempt that is repeated, is replaced."""
        rows.select(*self.schema.names).write.mode("overwrite").parquet(f"{self.root}/{name}")
        self._own.append(name)
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/{name}")

    def merge(self, reduce: Callable[[DataFrame], DataFrame]) -> None:
        """Store what ``reduce`` keeps of all rows as one table, if too many parts have gathered."""
        live = self.live()
        if len(live) <= self.most:
            return
        names = [n for n in self.committed() if not n.startswith(_MERGED)]
        rows = reduce(self.spark.read.schema(self.schema).parquet(*(f"{self.root}/{n}" for n in live)))
        known = {r["value"] for n in live if n.startswith(_MERGED) for r in self.spark.read.text(f"{self.root}/{n.removesuffix('rows')}covers").collect()}
        covers = sorted(known | ({*names} & {*live}))
        merged = f"{_MERGED}{len(covers):09d}-{uuid.uuid4().hex[:12]}"
        rows.select(*self.schema.names).write.parquet(f"{self.root}/{merged}/rows")
        self.spark.createDataFrame([(c,) for c in covers], "value string").coalesce(1).write.text(f"{self.root}/{merged}/covers")
        files = self._path("").getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        for name in self._replaced:
            files.delete(self._path(name), True)
        self._replaced, self._own = self._own, [merged]
