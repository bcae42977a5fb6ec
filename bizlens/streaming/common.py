"""Shared pieces of the streaming jobs: typed file streams and epoch-versioned totals tables."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from bizlens.sources import committed_path, write_report
from bizlens.sources.tables import SCHEMAS


def read_stream(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream table ``name`` from ``path``: a landing folder of Parquet files, or a single Parquet file."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    # A single file: stream it through a glob rooted at its folder.
    parent = os.path.dirname(path.rstrip("/"))
    return reader.option("basePath", parent).parquet(path.rstrip("/") + "*")


def latest_totals(spark: SparkSession, root: str, before: int | None = None) -> DataFrame | None:
    """The most recent committed epoch of a totals table (optionally only epochs before ``before``)."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(root)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return None
    epochs = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("epoch-"):
            epochs.append((int(name.split("-")[1]), status.getPath().toString()))
    for epoch, path in sorted(epochs, reverse=True):
        if before is not None and epoch >= before:
            continue
        done = committed_path(spark, path)
        if done is not None:
            return spark.read.parquet(done)
    return None


KEPT_EPOCHS = 20


def fold_into_totals(root: str, merge: Callable[[DataFrame | None, DataFrame], DataFrame], keep: int = KEPT_EPOCHS):
    """A ``foreachBatch`` function that folds each epoch's deltas into a versioned totals table.

    Epoch ``n`` is written to ``root/epoch-n`` from the latest committed
    epoch before it plus the batch. A replayed epoch finds its committed
    output and writes nothing, so every delta is applied exactly once. Each
    epoch holds the whole table, so of those written in this run only the last
    ``keep`` stay, for readers that still use them.
    """
    written: list[str] = []

    def apply(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        epoch = lambda n: os.path.join(root, f"epoch-{n:012d}")
        target = epoch(epoch_id)
        if committed_path(spark, target) is not None:
            return
        last = committed_path(spark, epoch(epoch_id - 1))  # nearly always there: no need to list them all
        prev = spark.read.parquet(last) if last else latest_totals(spark, root, before=epoch_id)
        write_report(merge(prev, batch), target)
        written.append(target)
        if len(written) > keep:
            old = spark._jvm.org.apache.hadoop.fs.Path(written.pop(0))
            old.getFileSystem(spark._jsc.hadoopConfiguration()).delete(old, True)

    return apply
