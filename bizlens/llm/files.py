"""Files that tasks write into, and read from, the shared folder of a run."""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark import TaskContext


def store(path: str) -> tuple[fs.FileSystem, str]:
    """File system and inner path of a folder or file named by a path or URI."""
    return fs.FileSystem.from_uri(path)


def new_file(folder: str, suffix: str) -> str:
    """A name that no other task or attempt uses; only names that a finished task returned are ever read."""
    context = TaskContext.get()
    part = context.partitionId() if context else 0
    return f"{folder}/{part:06d}-{uuid.uuid4().hex}{suffix}"


def open_new(path: str):
    """Open ``path`` for writing, with the folders above it."""
    where, inner = store(path)
    where.create_dir(inner.rpartition("/")[0], recursive=True)
    return where.open_output_stream(inner, compression=None)


def open_old(path: str):
    """Open ``path`` for random reads."""
    where, inner = store(path)
    return where.open_input_file(inner)
