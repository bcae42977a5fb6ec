"""Literal rows, raw text exports and report sinks."""

from __future__ import annotations

import csv
import hashlib
import os
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from bizlens.operators.cleaning import coerce_number


def load_rows(spark: SparkSession, rows, schema: StructType, defaults: dict | None = None) -> DataFrame:
    """Rows given as dicts; columns a row omits take their default (or NULL)."""
    defaults = defaults or {}
    given = [f.name for f in schema.fields if f.name not in defaults]
    partial = StructType([f for f in schema.fields if f.name in given])
    df = spark.createDataFrame([tuple(r.get(c) for c in given) for r in rows], partial)
    present = {}
    for f in schema.fields:
        if f.name in defaults:
            present[f.name] = F.lit(defaults[f.name]).cast(f.dataType)
        else:
            present[f.name] = F.col(f.name)
    return df.select([present[f.name].alias(f.name) for f in schema.fields])


DAMAGED = "damaged_record"
PROBLEM = "problem"
SOURCE = "source_file"


def files_by_header(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """CSV files under ``path`` by the column names in their first lines; only those lines are read."""
    jvm, found = spark._jvm, {}
    for name in spark.read.text(path).inputFiles():
        file = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(name))
        stream = file.getFileSystem(spark._jsc.hadoopConfiguration()).open(file)
        line = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8")).readLine()
        stream.close()
        if line:
            header = tuple(n.strip() for n in next(csv.reader([line.lstrip("\ufeff")])))
            found.setdefault(header, []).append(file.toString())
    return found


def count_fields(record: Column) -> Column:
    """Fields of a CSV record: separators outside quotes, and one."""
    bare = F.regexp_replace(record, '"(?:[^"]|"")*+"', "")
    return F.length(bare) - F.length(F.replace(bare, F.lit(","))) + 1


def read_by_header(spark: SparkSession, path: str, schema: StructType, null_text: str = "") -> DataFrame:
    """Read CSV exports whose files may order their columns differently, by the names in their headers.

    Returns the columns of ``schema`` and ``source_file``. Columns that a file
    lacks are NULL; others that it has are ignored. A record with too few or
    too many fields, or with a value that is not of its type, keeps its
    original text in ``damaged_record``, and ``problem`` is ``too short``,
    ``too long`` or ``unreadable``; both are NULL for good records.
    ``null_text`` is how the exports write NULL; by default, empty texts are
    NULL. Quotes inside a value are doubled, and values hold no line breaks, so
    large files are read in parts. An empty file, or one with a header alone, has no rows.
    """
    kinds = {f.name: f.dataType for f in schema.fields}
    tables = []
    for header, files in sorted(files_by_header(spark, path).items()):
        if twice := {n for n in header if n in kinds and header.count(n) > 1}:
            raise ValueError(f"{files[0]} has several columns named {', '.join(sorted(twice))}")
        fields = [StructField(n, kinds[n]) if n in kinds else StructField(f"_unused_{k}", StringType()) for k, n in enumerate(header)]
        layout = StructType([*fields, StructField(DAMAGED, StringType())])
        reader = spark.read.schema(layout).option("columnPruning", False)  # fields are only counted where all are read
        rows = reader.csv(files, header=True, nullValue=null_text, escape='"', columnNameOfCorruptRecord=DAMAGED)
        given = count_fields(F.col(DAMAGED))
        problem = F.when(given < len(header), "too short").when(given > len(header), "too long").otherwise("unreadable")
        columns = [(F.col(f"`{n}`") if n in header else F.lit(None).cast(kind)).alias(n) for n, kind in kinds.items()]
        source = F.col("_metadata.file_path").alias(SOURCE)
        tables.append(rows.select(*columns, source, DAMAGED, F.when(F.col(DAMAGED).isNotNull(), problem).alias(PROBLEM)))
    if not tables:
        return spark.createDataFrame([], StructType([*schema.fields, *[StructField(n, StringType()) for n in (SOURCE, DAMAGED, PROBLEM)]]))
    return reduce(DataFrame.unionByName, tables)


def read_raw_export(spark: SparkSession, path: str, schema: StructType, null_text: str = "", keep_damaged: bool = False) -> DataFrame:
    """Read CSV exports as text by their headers, then bring each column to its type in ``schema``.

    Texts stay as they are. Numbers that do not parse become NULL; a date or
    time that does not parse ends the job, as nothing can be reported without
    it. So does a record with too few or too many fields, unless
    ``keep_damaged`` is set: then its text is in ``damaged_record``, and what
    could be read of it in the other columns. See :func:`read_by_header` for
    how files are read.
    """
    raw = read_by_header(spark, path, StructType([StructField(f.name, StringType()) for f in schema.fields]), null_text)

    def typed(name: str, kind: str) -> Column:
        text = F.col(f"`{name}`")
        if kind == "string":
            return text
        if not kind.startswith(("date", "timestamp")):
            return coerce_number(text, kind)
        value = F.trim(text).try_cast(kind)
        wrong = F.concat(F.lit(f"{name} holds no {kind}: "), text)
        return F.when(text.isNotNull() & value.isNull() & F.col(DAMAGED).isNull(), F.raise_error(wrong)).otherwise(value)

    columns = [typed(f.name, f.dataType.simpleString()).alias(f.name) for f in schema.fields]
    if keep_damaged:
        return raw.select(*columns, DAMAGED)
    wrong = F.raise_error(F.concat(F.lit("record "), PROBLEM, F.lit(": "), DAMAGED)).cast("boolean")
    return raw.where(F.when(F.col(DAMAGED).isNotNull(), wrong).otherwise(True)).select(columns)


def file_statuses(df: DataFrame) -> list:
    """Name and Hadoop file status of every file that ``df`` reads."""
    spark, found = df.sparkSession, []
    for name in df.inputFiles():
        path = spark._jvm.org.apache.hadoop.fs.Path(spark._jvm.java.net.URI(name))
        found.append((name, path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path)))
    return found


def input_version(*tables: DataFrame) -> str:
    """A short name for the present content of ``tables``; it changes when a file is added, removed or rewritten.

    Tables that are not read from files are identified by their rows.
    """
    found = []
    for df in tables:
        files = file_statuses(df)
        for name, status in files:
            found.append(f"{name} {status.getLen()} {status.getModificationTime()}")
        if not files:
            found.append(str(tuple(df.agg(F.count("*"), F.sum(F.xxhash64("*").cast("decimal(38,0)"))).first())))
    return "input-" + hashlib.sha256("\n".join(sorted(found)).encode()).hexdigest()[:16]


def committed_path(spark: SparkSession, target: str) -> str | None:
    """The committed attempt of a report folder written by :func:`write_report`, if any."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(target)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return None
    for status in sorted(fs.listStatus(hpath), key=lambda s: s.getPath().getName()):
        attempt = status.getPath()
        if status.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(attempt, "_SUCCESS")):
            return attempt.toString()
    return None


def write_report(df: DataFrame, target: str, fmt: str = "parquet", folders_by: Sequence[str] = ()) -> str:
    """Write a report once and return the folder holding its committed files.

    Each attempt writes into its own sub-folder of ``target``; Spark's commit
    protocol marks it with ``_SUCCESS``. A rerun or a restart after a stop
    finds the committed attempt and reuses it instead of writing again, so
    nothing already written is ever deleted or duplicated. Give each state of
    the input a ``target`` of its own, named by :func:`input_version`.
    ``folders_by`` names columns whose values get a sub-folder each.
    """
    done = committed_path(df.sparkSession, target)
    if done is not None:
        return done
    attempt = os.path.join(target, f"attempt-{uuid.uuid4().hex[:12]}")
    writer = df.write.mode("errorifexists").partitionBy(*folders_by)
    if fmt == "csv":
        writer.option("header", True).csv(attempt)
    else:
        writer.format(fmt).save(attempt)
    return committed_path(df.sparkSession, target) or attempt
