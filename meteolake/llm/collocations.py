"""Finds the phrases of each language whose words belong together.

Partitioned mining (Savasere, Omiecinski and Navathe, "An Efficient Algorithm
for Mining Association Rules in Large Databases", 1995): the corpus is cut into
shards that fit in a task's memory. A phrase with ``MIN_COUNT`` occurrences
overall reaches its proportional share of them in one shard at least, so each
shard is mined completely at that lower support, what the shards propose is
gathered, and a last pass counts the candidates exactly. Pairs of words are
mined first, since longer phrases can only consist of frequent pairs.

Shards identify phrases by 64-bit hashes; the last pass counts them by text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteolake.llm.common import PACKED_COUNTS, add_counts, pack_counts, stored, with_python_workers

MIN_COUNT = 30
MAX_WORDS = 4
# A phrase goes if a longer one has at least this percentage of its occurrences.
CONTAINED_PERCENT = 80
TOP = 2000

SHARD_BYTES = 1 << 22
# Bytes hashed at once; longer words are hashed on their own.
CHUNK = 1 << 20
# The candidates' hashes are sent to the later passes as a bitmap of this many
# bits, whatever their number. Phrases that share a bit are counted too, then dropped.
FILTER_BITS = 1 << 26

_BLANK, _BREAK = 1, 2
_KIND = np.zeros(256, dtype=np.uint8)
_KIND[[0x20, 0x09]] = _BLANK
_KIND[[*b".,;:!?", *range(0x0A, 0x0E)]] = _BREAK
_U = np.uint64
# A value per byte, the same for A-Z and a-z, and the powers that tell places apart.
_VALUE = np.array([xxhash.xxh64_intdigest(bytes([b]).lower()) for b in range(256)], dtype=_U)
_BASE = 0x9E3779B97F4A7C15
_POWER = np.multiply.accumulate(np.r_[_U(1), np.full(CHUNK, _U(_BASE))])
_INVERSE = np.multiply.accumulate(np.r_[_U(1), np.full(CHUNK, _U(pow(_BASE, -1, 1 << 64)))])


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> _U(32))) * _U(0xD6E8FEB86659FD93)
    return x ^ (x >> _U(32))


def _words_of(data: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Start, end, hash and piece number of the words of ``data``, chunk by chunk."""
    at, pieces = 0, 0
    while at < len(data):
        chunk = data[at : at + CHUNK]
        kind = _KIND[chunk]
        if at + CHUNK < len(data):
            breaks = np.flatnonzero(kind)
            if not len(breaks):
                end = at + CHUNK
                while end < len(data) and not _KIND[data[end]]:
                    end += 1
                own = xxhash.xxh64_intdigest(data[at:end].tobytes().lower())
                yield np.array([at]), np.array([end]), np.array([own], dtype=_U), np.array([pieces])
                at = end
                continue
            chunk, kind = chunk[: breaks[-1] + 1], kind[: breaks[-1] + 1]
        edges = np.diff(np.r_[False, kind == 0, False].view(np.int8))
        starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        sums = np.r_[_U(0), np.cumsum(_VALUE[chunk] * _POWER[: len(chunk)], dtype=_U)]
        hashes = _mix((sums[ends] - sums[starts]) * _INVERSE[starts])
        before = np.cumsum(kind == _BREAK)
        yield starts + at, ends + at, hashes, before[starts] + pieces
        pieces += int(before[-1])
        at += len(chunk)


def _phrases(texts: pa.Array, seeds: np.ndarray) -> tuple[np.ndarray, list[np.ndarray], Iterator[tuple[np.ndarray, np.ndarray]]]:
    """The joined texts' bytes, their words, and place and hash of the phrases of each length.

    ``seeds`` holds a number per text that its phrases' hashes depend on.
    """
    lengths = pc.binary_length(texts).to_numpy().astype(np.int64)
    joined = pc.binary_join(pa.LargeListArray.from_arrays([0, len(texts)], texts), pa.scalar("\n", pa.large_string()))[0]
    data = np.frombuffer(joined.as_buffer(), dtype=np.uint8)
    parts = list(_words_of(data)) or [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, _U), np.empty(0, np.int64))]
    start, end, word, piece = map(np.concatenate, zip(*parts))
    row = np.searchsorted(np.cumsum(lengths + 1), start, side="right")

    def by_length() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        phrase = _mix(word + seeds[row])
        for n in range(1, MAX_WORDS + 1):
            whole = piece[: len(piece) - n + 1] == piece[n - 1 :]
            yield np.flatnonzero(whole), phrase[whole]
            phrase = _mix(phrase[:-1] * _U(_BASE) + word[n:])

    return data, [start, end, row], by_length()


def _shards(batches: Iterator[pa.RecordBatch], shard_bytes: int) -> Iterator[tuple[list[str], pa.Array, np.ndarray]]:
    """Languages, texts and seeds of shards of about ``shard_bytes``."""
    for batch in batches:
        texts = batch.column(1).cast(pa.large_string())
        shard = np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64)) // shard_bytes
        for own in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(shard)) + 1):
            if len(own):
                languages = batch.column(0).slice(own[0], len(own)).to_pylist()
                seed_of = {name: xxhash.xxh64_intdigest(name.encode("utf-8", "replace")) for name in set(languages)}
                yield languages, texts.slice(own[0], len(own)), np.array([seed_of[x] for x in languages], dtype=_U)


def _held(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bit = hashes % _U(FILTER_BITS)
    return (bitmap[bit >> _U(6)] >> (bit & _U(63))) & _U(1) == 1


def _propose(
    batches: Iterator[pa.RecordBatch], pairs: np.ndarray | None, min_count: int, total_bytes: int, shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Phrases that reach their shard's share of ``min_count``, with their counts there.

    Without ``pairs``, words and pairs of words; with the bitmap of frequent
    pairs, the longer phrases that consist of them. No others can be frequent.
    They travel packed, in parts that grow in number with the corpus.
    """
    for _, texts, seeds in _shards(batches, shard_bytes):
        share = min_count * pc.sum(pc.binary_length(texts)).as_py() // max(total_bytes, 1)
        frequent = None
        for n, (places, phrases) in enumerate(_phrases(texts, seeds)[2], 1):
            if pairs is not None and n == 2:
                frequent = np.zeros(places.max(initial=0) + MAX_WORDS, dtype=bool)
                frequent[places] = _held(pairs, phrases)
            if (n > 2) != (pairs is not None):
                continue
            if pairs is not None:
                phrases = phrases[np.all([frequent[places + i] for i in range(n - 1)], axis=0)]
            found, counts = np.unique(phrases, return_counts=True)
            good = counts >= share
            yield from pack_counts(found[good], counts[good], found[good], total_bytes // (2 * shard_bytes) + 1)


def _merge(proposed: pa.Table, least: int) -> pa.Table:
    """Phrases whose counts add up to ``least``, from all rows of one part."""
    phrases, counts = add_counts(proposed)
    return pa.table({"phrase": phrases[counts >= least]})


def _count(batches: Iterator[pa.RecordBatch], bitmap: np.ndarray, shard_bytes: int) -> Iterator[pa.RecordBatch]:
    """Occurrences by shard of the phrases in ``bitmap``, and of all words under an empty phrase."""
    names = ["lang", "phrase", "count"]
    for languages, texts, seeds in _shards(batches, shard_bytes):
        data, (start, end, row), phrases = _phrases(texts, seeds)
        words = np.bincount(row, minlength=len(texts))
        yield pa.RecordBatch.from_arrays([pa.array(languages), pa.array([""] * len(texts)), pa.array(words)], names=names)
        lower = data.tobytes().lower()
        for n, (places, hashes) in enumerate(phrases, 1):
            hit = _held(bitmap, hashes)
            _, first, counts = np.unique(hashes[hit], return_index=True, return_counts=True)
            at = places[hit][first]
            found = [lower[a:b] for a, b in zip(start[at].tolist(), end[at + n - 1].tolist())]
            if n > 1:
                found = [b" ".join(phrase.split()) for phrase in found]
            of = pa.array(languages).take(pa.array(row[at]))
            yield pa.RecordBatch.from_arrays([of, pa.array(found, pa.binary()).cast(pa.string()), pa.array(counts)], names=names)


def _bitmap(hashes: DataFrame) -> np.ndarray:
    """``FILTER_BITS`` bits; those of the given hashes are set."""
    bit = F.col("phrase").bitwiseAND(FILTER_BITS - 1)
    slots = hashes.groupBy(F.shiftright(bit, 6).alias("slot")).agg(F.bit_or(F.expr("shiftleft(1L, cast(phrase & 63 as int))")).alias("bits"))
    rows = slots.toArrow()
    bitmap = np.zeros(FILTER_BITS // 64, dtype=np.int64)
    bitmap[rows["slot"].to_numpy()] = rows["bits"].to_numpy()
    return bitmap.view(_U)


def phrase_counts(documents: DataFrame, min_count: int = MIN_COUNT, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Occurrences of each phrase of up to four words that has at least ``min_count``.

    Columns: lang, phrase (lower-case words joined by spaces), count. An empty
    phrase has the number of all the language's words. Phrases don't reach
    over punctuation or line ends; overlapping occurrences all count.
    """
    texts = documents.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    texts = with_python_workers(texts)
    size = F.octet_length("text").cast("long")
    partitions = texts.groupBy(F.spark_partition_id()).agg(F.sum(size).alias("bytes"), F.max(size).alias("longest"))
    largest_shard = F.max(F.least("bytes", F.col("longest") + shard_bytes))
    total, largest = (x or 0 for x in partitions.agg(F.sum("bytes"), largest_shard).first())
    # If no shard's share exceeds one, shards report everything and their counts add up.
    adds_up = min_count * largest < 2 * total
    least = min_count if adds_up else 1
    support = 0 if adds_up else min_count

    def frequent(pairs: Broadcast | None) -> np.ndarray:
        proposed = texts.mapInArrow(
            lambda batches: _propose(batches, pairs and pairs.value, support, total, shard_bytes), PACKED_COUNTS
        )
        return _bitmap(proposed.groupBy("part").applyInArrow(lambda rows: _merge(rows, least), "phrase long"))

    context = documents.sparkSession.sparkContext
    short = frequent(None)
    bitmap = context.broadcast(short | frequent(context.broadcast(short)))
    counted = texts.mapInArrow(lambda batches: _count(batches, bitmap.value, shard_bytes), "lang string, phrase string, count long")
    return (
        counted.groupBy("lang", "phrase").agg(F.sum("count").alias("count"))
        .where((F.col("count") >= min_count) | (F.col("phrase") == ""))
    )


def _part(words: Column, first: Column | int, n: Column) -> Column:
    return F.array_join(F.slice(words, first, n), " ")


def _exact(c: str) -> Column:
    return F.col(c).cast("decimal(19,0)")


def collocations(documents: DataFrame, min_count: int = MIN_COUNT, top: int = TOP, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """The ``top`` phrases of two to four words of each language, best first.

    A phrase that occurs ``a`` times and is cut in two parts that occur ``l``
    and ``r`` times scores 2,000,000 a / (l + r), rounded down; its worst cut
    counts, the earliest if several are. Phrases that a longer one nearly
    always contains are left out. Columns: lang (``und`` for NULL), rank (from
    1), phrase, a, l, r, n (all the language's words), score.

    Repeated rows count like any others. NULL and empty texts have no words,
    very long ones are read whole, and a table without texts gives no rows.
    Other columns of ``documents`` don't matter.
    """
    counts = stored(phrase_counts(documents, min_count, shard_bytes), "phrase-counts")
    words = F.split("phrase", " ")
    phrases = counts.where(F.instr("phrase", " ") > 0).select("lang", "phrase", F.col("count").alias("a"), words.alias("words"), F.size(words).alias("size"))

    cuts = F.transform(
        F.sequence(F.lit(1), F.col("size") - 1),
        lambda k: F.struct(k.alias("k"), _part(F.col("words"), 1, k).alias("first"), _part(F.col("words"), k + 1, F.col("size") - k).alias("rest")),
    )
    score = F.expr("2000000BD * cast(a as decimal(19,0)) div (cast(l as decimal(19,0)) + cast(r as decimal(19,0)))")
    worst = (
        phrases.select("lang", "phrase", "a", F.explode(cuts).alias("cut")).select("lang", "phrase", "a", "cut.*")
        .join(counts.select("lang", F.col("phrase").alias("first"), F.col("count").alias("l")), ["lang", "first"])
        .join(counts.select("lang", F.col("phrase").alias("rest"), F.col("count").alias("r")), ["lang", "rest"])
        .groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    )
    inner = F.flatten(F.transform(
        F.sequence(F.lit(2), F.col("size") - 1),
        lambda n: F.transform(F.sequence(F.lit(1), F.col("size") - n + 1), lambda i: _part(F.col("words"), i, n)),
    ))
    longer = (
        phrases.where("size > 2").select("lang", F.explode(inner).alias("phrase"), "a")
        .groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    )
    contained = F.coalesce(_exact("longer") * 100 >= _exact("a") * CONTAINED_PERCENT, F.lit(False))
    kept = worst.join(longer, ["lang", "phrase"], "left").where(~contained).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")

    # A language's phrases are ranked in parts first, so that no task gets them all.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))
    best = (
        kept.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).where(F.col("rank") <= top)
        .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    )
    totals = counts.where("phrase = ''").select("lang", F.col("count").alias("n"))
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
