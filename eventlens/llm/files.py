"""Binary files that tasks write to shared storage, and that other tasks read or memory-map."""

from __future__ import annotations

import os
import tempfile
import uuid

import numpy as np
from pyarrow import fs
from pyspark.sql import SparkSession

from eventlens.session import run_folder


def new_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` on shared storage, as a full URI that means the same in every process."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(run_folder(spark, job))
    store = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    store.mkdirs(path)
    return store.makeQualified(path).toString()


def _store(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri[5:].lstrip("/")
    return fs.FileSystem.from_uri(uri)


def write_file(folder: str, name: str, *parts) -> str:
    """Write buffers one after another as a new file and return its URI.

    The file name is unique to the call, so a task that runs twice leaves two
    files, and readers use the one whose URI the successful run returned.
    """
    uri = f"{folder}/{name}-{uuid.uuid4().hex}"
    store, path = _store(uri)
    with store.open_output_stream(path, compression=None) as out:
        for part in parts:
            out.write(part)
    return uri


def mapped(uri: str, kind: type) -> np.ndarray:
    """A file of numbers as a read-only memory map; from a remote store, of a local copy that lasts as long as the map."""
    store, path = _store(uri)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, kind, "r") if os.path.getsize(path) else np.empty(0, kind)
    with store.open_input_stream(path, compression=None) as source, tempfile.TemporaryFile() as copy:
        while block := source.read(1 << 24):
            copy.write(block)
        copy.flush()
        return np.memmap(copy, kind, "r") if copy.tell() else np.empty(0, kind)


class Table:
    """Sorted keys over several files in ascending ranges, with values in the rows beside them."""

    def __init__(self, files: list[str], columns: int):
        self._parts = []
        for file in files:
            whole = mapped(file, np.uint64).reshape(columns + 1, -1)
            if whole.shape[1]:
                self._parts.append((whole[0], whole[1:]))
        self._firsts = np.array([keys[0] for keys, _ in self._parts], np.uint64)
        self._offsets = np.cumsum([0] + [len(keys) for keys, _ in self._parts])
        self._columns = columns

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For ascending ``keys``: each one's row in the table, or -1, and its values, or zeros."""
        rows, values = np.full(len(keys), -1), np.zeros((self._columns, len(keys)), np.uint64)
        bounds = np.append(np.searchsorted(keys, self._firsts), len(keys))
        for (known, about), offset, start, end in zip(self._parts, self._offsets, bounds[:-1], bounds[1:]):
            at = np.minimum(np.searchsorted(known, keys[start:end]), len(known) - 1)
            hit = known[at] == keys[start:end]
            rows[start:end][hit] = at[hit] + offset
            values[:, start:end][:, hit] = about[:, at[hit]]
        return rows, values
