"""Joins of large tables whose keys are very unevenly used."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlens.sources.files import file_statuses

COPIES = 16
TASK_BYTES = 4 << 20  # bytes of input files whose rows one task may hold: about 250,000 order lines
WHOLE_BYTES = 16 << 20  # bytes of input files up to which every task may hold a whole dimension


def _input_bytes(df: DataFrame) -> int:
    return sum(status.getLen() for _, status in file_statuses(df))


def deal_out(df: DataFrame, *keys: str, task_bytes: int = TASK_BYTES) -> DataFrame:
    """Bring the rows with equal ``keys`` together, in more tasks rather than larger ones as the input grows.

    Small inputs leave the number of tasks to adaptive execution, which deals
    everything out to as many as there are cores. For large ones that is too
    few: a task's sorts and hash tables would grow with the input.
    """
    spark = df.sparkSession
    tasks = -(-_input_bytes(df) // task_bytes)
    if tasks <= spark.sparkContext.defaultParallelism:
        return df.repartition(*keys)
    return df.repartition(max(tasks, int(spark.conf.get("spark.sql.shuffle.partitions"))), *keys)


def join_spread(
    facts: DataFrame,
    dimension: DataFrame,
    keys: str | Sequence[str],
    by: str,
    how: str = "inner",
    copies: int = COPIES,
    whole_bytes: int = WHOLE_BYTES,
) -> DataFrame:
    """Join ``facts`` with the rows of ``dimension`` that their ``keys`` name, dealing each key out to ``copies`` tasks.

    For a few keys that hold much of ``facts``, such as a best-selling product.
    The column ``by`` of ``facts``, which must vary within a key, decides which
    copy of the dimension row a fact meets. ``how`` is ``inner`` or ``left``.

    A dimension read from at most ``whole_bytes`` of files goes to every task
    once, without copies. The copies of a larger one are formed by a cross join,
    whose size Spark estimates as a product: exploded copies count as a single
    one, and Spark would send them all to every task.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    if 0 < _input_bytes(dimension) <= whole_bytes:
        return facts.join(F.broadcast(dimension), keys, how)
    dealt = facts.withColumn("_copy", F.pmod(F.xxhash64(by), F.lit(copies)).cast("int"))
    numbers = facts.sparkSession.range(copies).select(F.col("id").cast("int").alias("_copy"))
    copied = dimension.crossJoin(F.broadcast(numbers))
    return deal_out(dealt, *keys, "_copy").join(copied, [*keys, "_copy"], how).drop("_copy")
