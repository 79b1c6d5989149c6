"""Helpers shared by the text operators."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.session import share_package_path, work_folder

PACKED_COUNTS = "part long, keys binary, counts binary"

# Words are separated by the ASCII space and the control characters 9 to 13.
WORD_BREAK = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of a text as an array; a NULL text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_BREAK), "")


def lower_ascii(text: Column) -> Column:
    """Lower-cases A-Z and leaves all other letters alone."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(text, upper, lower)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once.

    Inside a higher-order function an expression is evaluated for every
    element; binding it to a lambda variable first keeps array expressions
    linear in the array's length.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def word_hashes(words: list[bytes]) -> np.ndarray:
    """XXH64 of each word."""
    return np.frombuffer(b"".join(map(xxhash.xxh64_digest, words)), dtype=">u8").astype(np.uint64)


def pack_counts(keys: np.ndarray, counts: np.ndarray, hashes: np.ndarray, parts: int) -> Iterator[pa.RecordBatch]:
    """Keys and their counts as rows of ``PACKED_COUNTS``, one for each part of the hashes' range.

    Spark needs far more room and time for a row than for a number. Entries
    come in order of their hashes.
    """
    part = ((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
    rows = [(int(part[a]), keys[a:b].tobytes(), counts[a:b].tobytes()) for a, b in zip(edges, edges[1:]) if a < b]
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["part", "keys", "counts"])


def add_counts(packed: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys of packed rows and the sums of their counts."""
    keys, counts = (np.frombuffer(b"".join(packed[c].to_pylist()), dtype=np.int64) for c in ("keys", "counts"))
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    return keys[first], np.add.reduceat(counts[order], first)


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run, under the session's ``spark.checkpoint.dir``.

    A single-process session that names no such folder gets a temporary one;
    a session with separate executors must name a folder that they share.
    """
    context = spark.sparkContext
    unset = not context.getConf().get("spark.checkpoint.dir") and not context.getCheckpointDir()
    if unset and context.master.partition("[")[0] == "local":
        context.setCheckpointDir(tempfile.mkdtemp(prefix="checkpoints-"))
    return work_folder(spark, name)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` to the shared scratch folder and returns the written table.

    This cuts the lineage (a lost executor costs no recomputation) and gives
    later joins plain scans on both sides, whose hot keys Spark can split.
    """
    folder = scratch_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def with_python_workers(df: DataFrame) -> DataFrame:
    """``df``, with this package importable on the session's Python workers."""
    share_package_path(df.sparkSession)
    return df


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def with_row_key(df: DataFrame, column: str) -> DataFrame:
    """``df`` with a long that tells its rows apart, repeated rows included.

    The key is a hash of the file and position that a row is read from, so it
    is the same in every scan. A DataFrame that isn't read from Parquet files
    is stored first; store the result of a join yourself.
    """
    try:
        place = df.metadataColumn("_metadata")
    except AnalysisException:
        df = stored(df, "rows")
        place = df.metadataColumn("_metadata")
    return df.withColumn(column, F.xxhash64(place["file_path"], place["row_index"]))
