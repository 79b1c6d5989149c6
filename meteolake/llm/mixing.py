"""Interleaves sources so that every prefix holds their target weights.

Pfair scheduling: a source of weight w gets its k-th block released at slot
floor(k / w) and due by slot ceil((k + 1) / w). Taking, at each slot, the
released block that is due first keeps every source within one block of its
target at any point of the mix. The weights are kept as exact fractions.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from fractions import Fraction
from itertools import islice
from math import lcm

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteolake.llm.common import stored, unused_name, with_python_workers

BLOCK_CHARS = 65_536
# Slots that one task schedules at a time, or more if a source has fewer blocks than one in these.
FRAME_SLOTS = 1 << 16
# Characters of a source that are put in order together, never the whole source.
PART_CHARS = 1 << 23


@dataclass(frozen=True)
class Phase:
    """A stretch of the mix in which the same sources take part.

    It ends when one of them has no block left; the others then share its
    slots by their weights. Sources are numbered; weights are whole numbers.
    """

    start: int  # its first slot
    slots: int
    weights: dict[int, int]
    done: dict[int, int]  # each source's blocks before it

    @property
    def total(self) -> int:
        return sum(self.weights.values())

    @property
    def longest_wait(self) -> int:
        """No block has more slots than this between its release and its deadline."""
        return self.total // min(self.weights.values()) + 2

    def earliest_due(self, counts: dict[int, int], first: int, last: int, end: dict[int, int] | None = None) -> Iterator[tuple[int, int, int]]:
        """Source, block and slot for the slots from ``first`` to before ``last``.

        ``counts`` are the blocks that each source has had before; those from
        ``end`` on are left for later.
        """
        total = self.total
        waiting = [(counts[s] * total // w, s, counts[s]) for s, w in self.weights.items() if not end or counts[s] < end[s]]
        heapq.heapify(waiting)
        ready: list[tuple[int, int, int]] = []
        for slot in range(first, last):
            while waiting and waiting[0][0] <= slot:
                _, s, k = heapq.heappop(waiting)
                heapq.heappush(ready, (-(-(k + 1) * total // self.weights[s]), s, k))
            _, s, k = heapq.heappop(ready)
            yield s, k, slot
            if not end or k + 1 < end[s]:
                heapq.heappush(waiting, ((k + 1) * total // self.weights[s], s, k + 1))

    def counts_before(self, slot: int) -> dict[int, int]:
        """Blocks that each source has had by ``slot``, the same wherever it is worked out.

        Starts one longest wait earlier, from the shares rounded down and one
        block more for the sources whose next block is due first. All later
        deadlines can be met from there, and every block that is open at
        ``slot`` was released since.
        """
        total, first = self.total, max(0, slot - self.longest_wait)
        counts = {s: first * w // total for s, w in self.weights.items()}
        open_blocks = [s for s, w in self.weights.items() if first * w % total]
        open_blocks.sort(key=lambda s: (-(-(counts[s] + 1) * total // self.weights[s]), s))
        for s in open_blocks[: first - sum(counts.values())]:
            counts[s] += 1
        for s, k, _ in self.earliest_due(counts.copy(), first, slot):
            counts[s] = k + 1
        return counts

    def frames(self, frame_slots: int = FRAME_SLOTS) -> list[tuple[int, int]]:
        """First slot and end of stretches that can be scheduled apart from each other."""
        n = max(1, self.slots // max(frame_slots, self.longest_wait))
        edges = [self.slots * i // n for i in range(n + 1)]
        return list(zip(edges, edges[1:]))

    def schedule(self, first: int, last: int) -> Iterator[tuple[int, int, int]]:
        """Source, block and slot of a frame, counted from the start of the mix."""
        for s, k, slot in self.earliest_due(self.counts_before(first), first, last, self.counts_before(last)):
            yield s, self.done[s] + k, self.start + slot


def plan_phases(weights: list[float], blocks: list[int]) -> list[Phase]:
    """The phases of a mix of sources with these weights and numbers of blocks.

    A source can get one slot more than it has blocks; that slot stays empty.
    """
    if not all(0 < w < float("inf") for w in weights):
        raise ValueError("target weights must be positive numbers")
    exact = [Fraction(w) for w in weights]
    scale = lcm(*(w.denominator for w in exact))
    left = dict(enumerate(blocks))
    phases, start = [], 0
    while left:
        active = {s: int(exact[s] * scale) for s in left}
        total = sum(active.values())
        slots = min(-(-left[s] * total // w) for s, w in active.items())
        phases.append(Phase(start, slots, active, {s: blocks[s] - n for s, n in left.items()}))
        start += slots
        had = phases[-1].counts_before(slots)
        left = {s: n - had[s] for s, n in left.items() if n > had[s]}
    return phases


def source_sizes(documents: DataFrame) -> dict[str | None, int]:
    """Characters of each source; one row per source reaches the driver."""
    sizes = documents.groupBy("source").agg(F.sum(F.length("text")).alias("chars")).collect()
    return {r["source"]: r["chars"] or 0 for r in sizes}


def tempered_weights(sizes: Mapping[str | None, int], exponent: float = 0.5) -> dict[str | None, float]:
    """Each source's characters raised to ``exponent``; sources without text count one."""
    return {source: max(1, chars) ** exponent for source, chars in sizes.items()}


def mix_sources(
    documents: DataFrame, weights: Mapping[str | None, float] | None = None, block_chars: int = BLOCK_CHARS
) -> DataFrame:
    """``documents`` with mix_slot, mix_part and mix_offset: their mixed order.

    Every row is kept. A source's rows are shuffled by a hash of their ids,
    cut into blocks of ``block_chars`` characters (a row belongs to the block
    that its first character falls in), and each block takes the slot that the
    schedule gives it. Sorting by the three columns gives the mix. When a
    source runs out, the others share its slots by their weights.

    ``weights`` maps every source (None for NULL) to its target share; the
    default is :func:`tempered_weights`. A source without a weight is an error.
    NULL and empty texts count no characters, a very long text fills a block
    of its own and delays nothing else, repeated rows are all kept, and an
    empty table stays empty. Columns of these three names in ``documents`` are
    replaced.
    """
    documents = documents.drop("mix_slot", "mix_part", "mix_offset")
    sizes = source_sizes(documents)
    if not sizes:
        zero = F.lit(0).cast("long")
        return documents.withColumns({"mix_slot": zero, "mix_part": F.lit(0), "mix_offset": zero})
    weights = weights or tempered_weights(sizes)
    if missing := sizes.keys() - weights.keys():
        raise ValueError(f"sources without a target weight: {missing}")
    spark = documents.sparkSession
    phases = plan_phases([weights[s] for s in sizes], [chars // block_chars + 1 for chars in sizes.values()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for phase, first, last in zip(*(c.to_pylist() for c in batch.columns)):
                rows = phases[phase].schedule(first, last)
                while part := list(islice(rows, FRAME_SLOTS)):
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*part)], names=["of", "block", "slot"])

    # One row for some billions of characters.
    frames = spark.createDataFrame([(i, *f) for i, p in enumerate(phases) for f in p.frames()], "phase int, first long, last long")
    schedule = with_python_workers(frames).mapInArrow(run, "of long, block long, slot long")

    # Names that no column of the documents has.
    source, of, parts, key, chars = (unused_name(documents, f"mix_{c}") for c in ("source", "of", "parts", "key", "chars"))
    listed = spark.createDataFrame(
        [(s, i, n // PART_CHARS + 1) for i, (s, n) in enumerate(sizes.items())], f"{source} string, {of} long, {parts} long"
    )
    # Lengths are worked out here, so that texts only move if the caller keeps them.
    rows = (
        documents.join(F.broadcast(listed), F.col("source").eqNullSafe(F.col(source)))
        .withColumn(key, F.xxhash64("doc_id", F.crc32(F.coalesce("text", F.lit("")).cast("binary"))))
        .withColumn(chars, F.coalesce(F.length("text"), F.lit(0)).cast("long"))
        .withColumn("mix_part", F.pmod(key, parts).cast("int"))
    )
    # Characters of a source before each of its parts.
    before = Window.partitionBy("of").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    block_of = lambda offset: F.floor(offset / block_chars)
    part_sizes = (
        rows.groupBy(F.col(of).alias("of"), F.col("mix_part").alias("part")).agg(F.sum(chars).alias("chars"))
        .withColumn("before", F.coalesce(F.sum("chars").over(before), F.lit(0)))
    )
    blocks = F.explode(F.sequence(block_of(F.col("before")), block_of(F.col("before") + F.col("chars"))))
    placed = stored(
        part_sizes.select("of", "part", "before", blocks.alias("block")).join(schedule, ["of", "block"])
        .groupBy("of", "part", "before").agg(F.sort_array(F.collect_list("slot")).alias("slots")),
        "mix-parts",
    )
    in_part = Window.partitionBy(of, "mix_part").orderBy(F.xxhash64(F.lit(1), key), "doc_id")
    within = F.sum(chars).over(in_part.rowsBetween(Window.unboundedPreceding, 0)) - F.col(chars)
    ordered = rows.withColumn("mix_offset", within)
    part_of, part, start, slots = (unused_name(ordered, f"part_{c}") for c in placed.columns)
    joined = ordered.join(placed.toDF(part_of, part, start, slots), (F.col(of) == F.col(part_of)) & (F.col("mix_part") == F.col(part)))
    # A source's later blocks have later slots, so its slots are in the order of its blocks.
    slot = F.get(slots, (block_of(F.col(start) + F.col("mix_offset")) - block_of(F.col(start))).cast("int"))
    names = [F.col(f"`{c}`") for c in documents.columns]
    return joined.select(*names, slot.alias("mix_slot"), "mix_part", "mix_offset")
