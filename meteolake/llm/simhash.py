"""SimHash near-duplicates, found with tables of distances to pivots.

A text's fingerprint is the bitwise majority of its shingles' hashes. Two
fingerprints within ``max_bits`` differing bits are linked, and linked
fingerprints form components.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.llm.common import stored, unused_name, with_python_workers, with_row_key
from meteolake.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42

# Reference fingerprints; any fixed, well spread values serve.
PIVOTS = np.array([xxhash.xxh64_intdigest(bytes([i])) for i in range(12)], dtype=np.uint64)


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Majority of each bit over the hashes of all shingles, repeats included.

    A text of fewer words is one shingle; one without words has zero.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    digest = partial(xxhash.xxh64_intdigest, seed=HASH_SEED)
    hashes = np.fromiter(map(digest, map(b" ".join, shingles)), dtype="<u8")
    counts = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 1 << 14):
        bits = np.unpackbits(hashes[start : start + (1 << 14)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.uint16)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, id_column: str = "doc_id", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row per document: id, fingerprint (the 64 bits as a signed long)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            signed = pa.array(np.array(values, dtype=np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), signed], names=["id", "fingerprint"])

    kind = documents.schema[id_column].dataType.simpleString()
    rows = documents.select(F.col(id_column).alias("id"), "text")
    return with_python_workers(rows).mapInArrow(run, f"id {kind}, fingerprint long")


def _blocks(free: int, parts: int) -> list[int]:
    """``parts`` bit masks that divide the set bits of ``free`` evenly."""
    bits = [1 << i for i in range(64) if free >> i & 1]
    return [sum(bits[len(bits) * k // parts : len(bits) * (k + 1) // parts]) for k in range(parts)]


def linked(values: np.ndarray, max_bits: int, free: int = 0, small: int = 1024) -> list[tuple[int, int]]:
    """Links that connect whatever pairs within ``max_bits`` connect.

    ``values`` are distinct fingerprints that agree on the bits outside
    ``free``. They are searched in order of their distance to the first pivot:
    by the triangle inequality the distances of a near pair to any pivot
    differ by at most ``max_bits``, so pairs with a greater difference are
    discarded and only the rest is compared. A value leaves the search once it
    is linked, so the links are fewer than the values. A large set is first
    divided by blocks of free bits, one of which every near pair shares.
    """
    if len(values) > small and free.bit_count() > max_bits + 1:
        found = []
        for mask in _blocks(free, max_bits + 1):
            key = values & np.uint64(mask)
            order = np.argsort(key, kind="stable")
            for group in np.split(values[order], np.flatnonzero(np.diff(key[order])) + 1):
                if 1 < len(group) < len(values):
                    found += linked(group, max_bits, free & ~mask, small)
                elif len(group) == len(values):
                    found += linked(group, max_bits, 0, small)
        return found
    distances = np.bitwise_count(values[:, None] ^ PIVOTS).astype(np.int8)
    order = np.argsort(distances[:, 0], kind="stable")
    values, distances = values[order], distances[order]
    unseen = np.ones(len(values), dtype=bool)
    found = []
    for seed in range(len(values)):
        queue = [seed] if unseen[seed] else []
        unseen[seed] = False
        while queue:
            at = queue.pop()
            first, last = np.searchsorted(distances[:, 0], [distances[at, 0] - max_bits, distances[at, 0] + max_bits + 1])
            rest = first + np.flatnonzero(unseen[first:last])
            rest = rest[np.abs(distances[rest] - distances[at]).max(axis=1) <= max_bits]
            rest = rest[np.bitwise_count(values[rest] ^ values[at]) <= max_bits]
            unseen[rest] = False
            queue += rest.tolist()
            found += [(int(values[at]), int(values[r])) for r in rest]
    return found


def near_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``max_bits``.

    Two such fingerprints agree on one of ``max_bits + 1`` blocks of bits and,
    among the other bits, on one of as many smaller blocks. Each fingerprint
    is therefore sent to one bucket per pair of blocks (16 for 3 bits, each
    keyed by 28 bits), and :func:`linked` searches each bucket.
    """
    tables = [(outer, inner) for outer in _blocks((1 << 64) - 1, max_bits + 1) for inner in _blocks(~outer & ((1 << 64) - 1), max_bits + 1)]
    signed = lambda mask: mask - (1 << 64) if mask >> 63 else mask
    keys = F.array(*[F.xxhash64(F.lit(n), F.col("fingerprint").bitwiseAND(F.lit(signed(a | b)))) for n, (a, b) in enumerate(tables)])
    free = [~(a | b) & ((1 << 64) - 1) for a, b in tables]

    def search(bucket: np.ndarray, table: int) -> list[tuple[int, int]]:
        return linked(bucket.view(np.uint64), max_bits, free[table])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = value = table = np.empty(0, dtype=np.int64)
        for batch in chain(batches, [None]):
            if batch is not None:
                parts = [batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(3)]
                key, value, table = (np.concatenate(x) for x in zip((key, value, table), parts))
            ends = np.flatnonzero(np.diff(key)) + 1
            starts, stops = np.r_[0, ends], np.r_[ends, len(key)]
            # The last bucket may go on in the next batch.
            whole = len(starts) - (batch is not None)
            links = [x for i in np.flatnonzero(stops[:whole] - starts[:whole] > 1) for x in search(value[starts[i] : stops[i]], table[starts[i]])]
            if links:
                a, b = np.array(links, dtype=np.uint64).view(np.int64).T
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])
            if batch is not None:
                rest = starts[-1]
                key, value, table = key[rest:], value[rest:], table[rest:]

    buckets = distinct.select("fingerprint", F.posexplode(keys).alias("n", "key")).select("key", "fingerprint", F.col("n").cast("long"))
    return with_python_workers(buckets.repartition("key").sortWithinPartitions("key")).mapInArrow(run, "a long, b long")


def group_near_duplicates(
    documents: DataFrame, id_column: str = "doc_id", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """One row per document: id, fingerprint (signed long), component_id.

    ``component_id`` is the least id among the documents reachable over links
    of at most ``max_bits`` bits, the document itself included. A NULL or
    blank text has fingerprint zero and is linked like any other. Repeated
    rows and ids are kept; NULL ids count only where a component has no other.
    """
    rows = stored(fingerprints(documents, id_column, shingle_words), "fingerprints")
    distinct = stored(rows.groupBy("fingerprint").agg(F.min("id").alias("least_id")), "distinct-fingerprints")
    nodes = stored(connected_components(near_links(distinct, max_bits)), "components")
    of_root = stored(
        distinct.join(nodes, distinct["fingerprint"] == nodes["node"])
        .groupBy("root")
        .agg(F.min("least_id").alias("root_id")),
        "component-ids",
    )
    labels = (
        distinct.join(nodes, distinct["fingerprint"] == nodes["node"], "left")
        .join(of_root, "root", "left")
        .select("fingerprint", F.coalesce("root_id", "least_id").alias("component_id"))
    )
    labels = stored(labels, "labels")
    return rows.join(labels, "fingerprint").select("id", "fingerprint", "component_id")


def hex_fingerprints(groups: DataFrame) -> DataFrame:
    """doc_id, fingerprint as 16 lower-case hex digits, component_id."""
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select(F.col("id").alias("doc_id"), digits.alias("fingerprint"), "component_id")


def keep_one_per_group(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``documents`` with all but one of each group left out.

    Groups are those of :func:`group_near_duplicates`. Rows are told apart by
    where they are stored, so repeated and NULL ids make no difference.
    """
    row = unused_name(documents, "row_key")
    keyed = with_row_key(documents, row)
    groups = group_near_duplicates(keyed, row, shingle_words, max_bits)
    dropped = stored(groups.where("id <> component_id").select(F.col("id").alias(row)), "near-duplicates")
    return keyed.join(dropped, row, "left_anti").select(*[F.col(f"`{c}`") for c in documents.columns])
