"""Parquet tables that change together or not at all.

Each change writes its rows below ``<root>/<table>/batch=<number>`` and then
puts the batch's number into one small file, in one step. Readers pass over
batches beyond that number, so they never see a table ahead of the others or
half written. A change that stopped on its way is simply written again.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxpulse.session import new_work_dir

WHOLE = "whole"


class TableSet:
    """The tables below ``root``, with ``schemas`` by table name.

    A batch adds rows to its tables, except for those in ``newest``: of these
    the newest batch holds for each value of the named column, or for the
    ``WHOLE`` table. One writer at a time changes a set.
    """

    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, str], newest: dict[str, str] | None = None):
        self._spark, self._root, self._schemas, self._newest = spark, root.rstrip("/"), schemas, newest or {}
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._marker = self._hadoop.Path(f"{self._root}/last_batch")
        self._files = self._marker.getFileSystem(spark._jsc.hadoopConfiguration())
        self._written: dict[tuple[str, object], str] = {}
        self._replaced: list[str] = []

    def last_batch(self) -> int:
        """The number of the last complete batch, -1 before the first."""
        if not self._files.exists(self._marker):
            return -1
        stream = self._files.open(self._marker)
        try:
            return int(stream.readLine())
        finally:
            stream.close()

    @contextmanager
    def staged(self, rows: DataFrame) -> Iterator[DataFrame]:
        """``rows``, computed once for changes of several tables and kept in
        files until those are done."""
        path = new_work_dir(self._spark, "batch")
        folder = self._hadoop.Path(path)
        try:
            rows.write.parquet(path)
            yield self._spark.read.schema(rows.schema).parquet(path)
        finally:
            folder.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(folder, True)

    def _complete(self, batch: int) -> None:
        """Store the number under its name by one rename, which replaces the old one."""
        new = self._hadoop.Path(f"{self._root}/_last_batch-{uuid.uuid4().hex}")
        stream = self._files.create(new)
        stream.writeBytes(f"{batch}\n")
        stream.close()
        context = self._hadoop.FileContext.getFileContext(new.toUri(), self._spark._jsc.hadoopConfiguration())
        overwrite = self._spark.sparkContext._gateway.new_array(self._hadoop.Options.Rename, 1)
        overwrite[0] = self._hadoop.Options.Rename.OVERWRITE
        context.rename(self._files.makeQualified(new), self._files.makeQualified(self._marker), overwrite)

    def read(self, name: str) -> DataFrame:
        """The table as the last complete batch left it."""
        last, path = self.last_batch(), f"{self._root}/{name}"
        if last < 0 or not self._files.exists(self._hadoop.Path(path)):
            return self._spark.createDataFrame([], self._schemas[name])
        rows = self._spark.read.schema(f"{self._schemas[name]}, is_row boolean, batch long").parquet(path).where(F.col("batch") <= last)
        by = self._newest.get(name)
        if by == WHOLE:
            # Only folder names are read for this.
            rows = rows.where(F.col("batch") == F.lit(rows.agg(F.max("batch")).first()[0]))
        elif by:
            newest = rows.groupBy(F.col(by).alias("_by")).agg(F.max("batch").alias("_batch"))
            # Short, one row for each value; a join that shuffled would gather a value's rows in one task.
            rows = rows.join(F.broadcast(newest), F.col(by).eqNullSafe(F.col("_by")) & (F.col("batch") == F.col("_batch"))).drop("_by", "_batch")
        return rows.where("is_row").select(*self._columns(name))

    def write(self, tables: dict[str, DataFrame], batch: int | None = None, emptied: dict[str, DataFrame] | None = None) -> None:
        """Change the given tables in one step, as the next batch unless its
        number is given (then a complete one is not written again). ``emptied``
        has, by table, the values of its ``newest`` column that may be left
        without rows.

        Files that this object wrote and that newer ones replace are removed
        with the next batch, so that running reads can end.
        """
        last = self.last_batch()
        batch = last + 1 if batch is None else batch
        if batch <= last:
            return
        replaced = []
        for name, rows in tables.items():
            path, by = f"{self._root}/{name}/batch={batch}", self._newest.get(name)
            rows = rows.select(*self._columns(name))
            rows = rows.withColumn("is_row", F.lit(True))
            if name in (emptied or {}):
                rows = rows.unionByName(emptied[name].select(by, F.lit(False).alias("is_row")), allowMissingColumns=True)
            # Few files for each value, but a large value's rows are dealt over several tasks.
            writer = rows.hint("rebalance", by).write.partitionBy(by) if by and by != WHOLE else rows.write
            writer.mode("overwrite").parquet(path)
            for part in self._parts(path, by):
                if (name, part) in self._written:
                    replaced.append(self._written[name, part])
                self._written[name, part] = f"{path}/{part}" if part else path
        self._complete(batch)
        for path in self._replaced:
            self._files.delete(self._hadoop.Path(path), True)
        self._replaced = replaced

    def _columns(self, name: str) -> list[str]:
        return self._spark.createDataFrame([], self._schemas[name]).columns

    def _parts(self, path: str, by: str | None) -> list[str]:
        """The folders of a batch that later batches may replace."""
        if not by or by == WHOLE:
            return [""] if by else []
        return [x.getPath().getName() for x in self._files.listStatus(self._hadoop.Path(path)) if x.isDirectory()]
