"""Binary files that tasks write into a folder all executors and the driver share.

Every attempt of a task writes a file under a name of its own, and only the names that the
job's result lists are ever read: a file of a lost or repeated attempt is never looked at.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyarrow import fs
from pyspark.sql import DataFrame


def _located(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri)


@contextmanager
def new_file(folder: str, suffix: str):
    """A new file in `folder` (a URI), open for writing; gives its URI and the stream."""
    uri = f"{folder}/{uuid.uuid4().hex}{suffix}"
    store, path = _located(uri)
    store.create_dir(path.rpartition("/")[0], recursive=True)
    with store.open_output_stream(path, compression=None) as out:
        yield uri, out


def open_stream(uri: str):
    store, path = _located(uri)
    return store.open_input_stream(path, compression=None)


def open_file(uri: str):
    """Open for reads at any position."""
    store, path = _located(uri)
    return store.open_input_file(path)


def as_uri(folder: str) -> str:
    return folder if "://" in folder else "file://" + folder.removeprefix("file:")


def one_task_each(files: DataFrame, key: str) -> DataFrame:
    """The rows of a list of files, each in a partition of its own; `key` differs in every row."""
    return files.repartitionByRange(max(1, files.count()), key)
