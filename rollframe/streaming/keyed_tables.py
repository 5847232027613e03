"""Tables with one row per key that micro-batches keep current.

Micro-batch ``n`` appends the rows of the keys that it changes, as
``<table>/changes/epoch=<n>``, and touches nothing else.  Readers merge the
changes of a key.  After every few micro-batches all changes so far are merged
into ``<table>/merged/epoch=<n>``, so that readers never merge many.

A micro-batch reads only what earlier ones wrote, so one that runs again after a
failure writes the same again.  Folders that no reader and no such second run
needs any more are removed by the run that wrote them; those of earlier runs are
left to the table's owner.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollframe.streaming.sinks import newest_epoch, remove_written

CHANGES_PER_MERGE = 8

Merge = Callable[[DataFrame], DataFrame]


def newest_by(keys: Sequence[str]) -> Merge:
    """Keep each key's row of the newest ``epoch``; null keys are keys like others."""

    def merge(rows: DataFrame) -> DataFrame:
        columns = [c for c in rows.columns if c != "epoch"]
        newest = F.max_by(F.struct(*columns), "epoch").alias("row")
        return rows.groupBy(F.struct(*keys).alias("key")).agg(newest).select("row.*")

    return merge


class KeyedTable:
    """One run's hold on a keyed table.

    ``merge`` takes rows of several epochs, with their ``epoch``, and returns one
    row per key without it.
    """

    def __init__(self, spark: SparkSession, path: str, merge: Merge, changes_per_merge: int = CHANGES_PER_MERGE):
        self.spark, self.path, self.merge, self.changes_per_merge = spark, path, merge, changes_per_merge
        self._written: set[tuple[str, int]] = set()

    def _epochs(self, kind: str) -> list[int]:
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{kind}/epoch=*/_SUCCESS")
        files = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(folder) or []
        return sorted(int(f.getPath().getParent().getName().removeprefix("epoch=")) for f in files)

    def _rows(self, before: int | None) -> DataFrame | None:
        """All rows that a reader has to merge, with their epoch."""
        merged = newest_epoch(self.spark, f"{self.path}/merged", before)
        paths = [] if merged is None else [(merged, f"{self.path}/merged/epoch={merged}")]
        paths += [
            (epoch, f"{self.path}/changes/epoch={epoch}") for epoch in self._epochs("changes")
            if (merged is None or epoch > merged) and (before is None or epoch < before)
        ]
        rows = None
        for epoch, path in paths:
            part = self.spark.read.parquet(path).withColumn("epoch", F.lit(epoch).cast("long"))
            rows = part if rows is None else rows.unionByName(part)
        return rows

    def read(self, before: int | None = None, keys: DataFrame | None = None) -> DataFrame | None:
        """The table as of the newest micro-batch (older than ``before`` when given), or None.

        With ``keys``, whose columns the table has too, only their rows are merged.
        """
        rows = self._rows(before)
        if rows is not None and keys is not None:
            rows = rows.join(keys.hint("merge"), keys.columns, "left_semi")
        return None if rows is None else self.merge(rows)

    def append(self, rows: DataFrame, epoch: int) -> None:
        """Add the rows of the keys that micro-batch ``epoch`` changes; each key comes once."""
        self._write(rows, "changes", epoch)
        merged = newest_epoch(self.spark, f"{self.path}/merged", before=epoch)
        since = [e for e in self._epochs("changes") if (merged is None or e > merged) and e <= epoch]
        if len(since) >= self.changes_per_merge:
            self._write(self.read(before=epoch + 1), "merged", epoch)
            if merged is not None:
                self._remove_older(merged)

    def _write(self, rows: DataFrame, kind: str, epoch: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.path}/{kind}/epoch={epoch}")
        self._written.add((kind, epoch))

    def _remove_older(self, merged: int) -> None:
        """Remove what this run wrote and the merge of epoch ``merged`` holds.

        The micro-batch now running may run again and then reads that merge.
        """
        for kind, epoch in sorted(self._written):
            if epoch < merged or (kind == "changes" and epoch == merged):
                remove_written(self.spark, f"{self.path}/{kind}/epoch={epoch}")
                self._written.remove((kind, epoch))
