"""Scores texts with a model that mixes the predictions of hashed contexts.

A text's bytes are coded bit by bit. Each context order (the last one to six
bytes) predicts a bit from how often it was 0 and 1 there in the training
texts; the counts lie in a table of fixed size under a hash of the context. A
gated logistic mixer weighs the predictions, and an adaptive map refines the
result. Mixer and map learn online, each n-gram being predicted from the counts
without itself. A word-frequency score is given for comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.llm.common import PACKED_COUNTS, add_counts, pack_counts, stored, unused_name, with_python_workers, with_row_key, word_hashes

CONTEXT_BYTES = (1, 2, 3, 4, 5, 6)
ORDERS, LONGEST = len(CONTEXT_BYTES), max(CONTEXT_BYTES)
TABLE_SLOTS = 1 << 21  # per order, a power of two
BLOCK_SLOTS = 1 << 14  # slots that travel together
# Word counts up to this many are sent to every task; more are joined.
MAX_SENT_WORDS = 8_000_000
SLICE_BYTES = 1 << 19
END_OF_TEXT = 0xFF  # no UTF-8 text contains this byte

GATES, BUCKETS = ORDERS + 1, 33
LEARNING_RATE, BATCH = 0.1, 1024
PRICED_AT_ONCE = 4096
HELD_KEYS = 1_500_000
PART_BYTES = 1 << 22  # text whose counts are added up together
PRICE_BITS = 22  # a task remembers up to 2 to this power of prices

_ODD = np.array([xxhash.xxh64_intdigest(bytes([i])) | 1 for i in range(ORDERS + 1)], dtype=np.uint64)
# Marks a word's key, which is thus negative as a signed long; n-grams have 56 bits.
_WORD = np.uint64(1 << 63)


def _bytes(text: str | None) -> bytes:
    """UTF-8 with A-Z in lower case."""
    return (text or "").encode("utf-8", "replace").lower()


def _tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A key for each word and for the end of each text; tokens per text."""
    tokens, ends = [], []
    for text in texts:
        tokens += text.split()
        tokens.append(b"")
        ends.append(len(tokens))
    return word_hashes(tokens) | _WORD, np.diff(ends, prepend=0)


def _grams(texts: list[bytes]) -> np.ndarray:
    """Each byte below the ``LONGEST`` before it, the nearest of them on top.

    There is one more for each end. N-grams in order have their contexts of
    every length in order, so that sorted ones use nearby slots.
    """
    edge = bytes([END_OF_TEXT])
    data = np.frombuffer(edge * LONGEST + b"".join(t + edge + edge * LONGEST for t in texts), dtype=np.uint8).astype(np.uint64)
    packed = data[LONGEST:].copy()
    for k in range(1, LONGEST + 1):
        packed |= data[LONGEST - k : len(data) - k] << np.uint64(8 * (LONGEST + 1 - k))
    ends = np.cumsum([len(t) + 1 + LONGEST for t in texts])
    padding = (ends[:, None] - 1 - np.arange(LONGEST)).ravel()
    keep = np.ones(len(packed), dtype=bool)
    keep[padding] = False
    return packed[keep]


def _slices(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Parts of batches with some ``SLICE_BYTES`` of text each, or one text."""
    for batch in batches:
        start, size, texts = 0, 0, []
        for i, text in enumerate(batch.column(column)):
            texts.append(_bytes(text.as_py()))
            size += len(texts[-1])
            if size >= SLICE_BYTES or i == len(batch) - 1:
                yield batch.slice(start, i + 1 - start), texts
                start, size, texts = i + 1, 0, []


def _bits(grams: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each bit of the last bytes: its slots, a row per order, and the bit.

    The bits before it are part of the context. A context is hashed once for
    each half of the byte; the slots of the bits within it lie side by side.
    """
    for half in (4, 0):
        before = (grams & np.uint64(0xFF) | np.uint64(0x100)) >> np.uint64(4 + half)
        places = np.empty((ORDERS, len(grams)), dtype=np.int64)
        for k, length in enumerate(CONTEXT_BYTES):
            context = grams >> np.uint64(8 * (LONGEST + 1 - length))
            mixed = (context << np.uint64(8) | before) * _ODD[k] + _ODD[-1]
            mixed ^= mixed >> np.uint64(32)
            mixed *= _ODD[-1]
            places[k] = (mixed >> np.uint64(40) & np.uint64(TABLE_SLOTS - 1)) + np.uint64(k * TABLE_SLOTS)
        digit = (grams >> np.uint64(half)).astype(np.int64) & 15 | 16
        for bit in (3, 2, 1, 0):
            yield places ^ digit >> bit + 1, digit >> bit & 1


def log_odds(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    return np.log((ones + np.float32(0.2)) / (zeros + np.float32(0.2)))


def _widened(halves: np.ndarray) -> np.ndarray:
    """Finite numbers of half precision in single precision, much faster than by ``astype``."""
    bits = halves.view(np.int16).astype(np.int32)
    bits <<= 13
    bits &= -0x70002000  # the sign, five bits of exponent and ten of fraction
    return bits.view(np.float32) * np.float32(2.0**112)


class Prices:
    """Log10 probabilities of n-grams, worked out once while they are remembered.

    Each has one place, given by a hash, that a later n-gram may take over.
    """

    def __init__(self, mixer: Mixer, table: np.ndarray, bits: int = PRICE_BITS) -> None:
        self.mixer, self.table, self.shift = mixer, table, np.uint64(64 - bits)
        self.grams, self.prices = np.full(1 << bits, _WORD), np.zeros(1 << bits)

    def of(self, grams: np.ndarray) -> np.ndarray:
        at = (grams * _ODD[0] >> self.shift).astype(np.int64)
        found = self.prices[at]
        new = np.flatnonzero(self.grams[at] != grams)
        if len(new):
            missing, of = np.unique(grams[new], return_inverse=True)
            priced = self.mixer.log10_probabilities(self.table, missing)
            found[new] = priced[of]
            at = (missing * _ODD[0] >> self.shift).astype(np.int64)
            # Of several n-grams with one place, the same one leaves both its values.
            at, last = np.unique(at, return_index=True)
            self.grams[at], self.prices[at] = missing[last], priced[last]
        return found


@dataclass
class Mixer:
    """Weighs the orders' predictions, then refines the result."""

    weights: np.ndarray  # (8 bits, GATES, ORDERS)
    refined: np.ndarray  # (8 bits, BUCKETS), probability of a 1

    @classmethod
    def fresh(cls) -> Mixer:
        even = 1 / (1 + np.exp(-np.linspace(-8, 8, BUCKETS)))
        return cls(np.full((8, GATES, ORDERS), 0.4, dtype=np.float32), np.tile(even, (8, 1)))

    def mix(self, bit: int, inputs: np.ndarray, gates: np.ndarray) -> np.ndarray:
        """Log-odds of a 1; a gate is the number of orders that lean either way."""
        return np.clip((self.weights[bit] @ inputs)[gates, np.arange(len(gates))], -8, 8)

    def _buckets(self, odds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        place = (odds + 8) / 16 * (BUCKETS - 1)
        low = np.minimum(place.astype(np.int64), BUCKETS - 2)
        return low, place - low

    def learn(self, counts: np.ndarray, grams: np.ndarray, times: np.ndarray) -> np.ndarray:
        """One online pass over n-grams; gives the events seen per map bucket.

        ``counts`` holds each slot's counts of 0 and 1, from which one event of
        the n-gram itself is left out. Each small batch is predicted before the
        weights move towards it.
        """
        seen = np.zeros((8, 2 * BUCKETS))
        times = times.astype(np.float32)
        for bit, (slots, truth) in enumerate(_bits(grams)):
            found, one = np.take(counts, slots, axis=0), truth.astype(np.float32)
            inputs = log_odds(np.maximum(found[..., 0] - (1 - one), 0), np.maximum(found[..., 1] - one, 0))
            gates = np.count_nonzero(inputs, axis=0)
            odds = np.empty(len(grams), dtype=np.float32)
            for start in range(0, len(grams), BATCH):
                part = slice(start, start + BATCH)
                odds[part] = self.mix(bit, inputs[:, part], gates[part])
                error = (one[part] - 1 / (1 + np.exp(-odds[part]))) * times[part]
                of_gate = (gates[part] == np.arange(GATES)[:, None]).astype(np.float32)
                step = (of_gate * error) @ inputs[:, part].T
                self.weights[bit] += np.float32(LEARNING_RATE) * step / np.maximum(of_gate @ times[part], 1)[:, None]
            low, share = self._buckets(odds)
            low += truth * BUCKETS
            seen[bit] += np.bincount(low, times * (1 - share), 2 * BUCKETS) + np.bincount(low + 1, times * share, 2 * BUCKETS)
        return seen

    def log10_probabilities(self, table: np.ndarray, grams: np.ndarray) -> np.ndarray:
        """Of each n-gram's last byte after the bytes before it.

        ``table`` holds each slot's log-odds of a 1.
        """
        total = np.zeros(len(grams))
        for start in range(0, len(grams), PRICED_AT_ONCE):
            part = slice(start, start + PRICED_AT_ONCE)
            chance = np.ones(len(grams[part]))
            for bit, (slots, truth) in enumerate(_bits(grams[part])):
                inputs = _widened(np.take(table, slots))
                odds = self.mix(bit, inputs, np.count_nonzero(inputs, axis=0))
                low, share = self._buckets(odds)
                refined = np.take(self.refined[bit], low) * (1 - share) + np.take(self.refined[bit], low + 1) * share
                one = (1 / (1 + np.exp(-odds)) + refined) / 2
                chance *= np.where(truth, one, 1 - one)
            total[part] = np.log10(chance)
        return total


def _merge(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    return keys[starts], np.add.reduceat(counts, starts)


def count_corpus(texts: DataFrame) -> DataFrame:
    """Counts over all ``text`` values: key, n. Words have negative keys, n-grams others.

    Tasks add up their own counts and pass them on when they hold millions of
    keys, so memory stays bounded and frequent keys travel rarely.
    """
    parts = (texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0) // PART_BYTES + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def flush() -> Iterator[pa.RecordBatch]:
            keys, counts = held.pop()
            hashes = keys * _ODD[0]
            order = np.argsort(hashes)
            return pack_counts(keys[order], counts[order], hashes[order], parts)

        for _, data in _slices(batches, 0):
            held += [np.unique(keys, return_counts=True) for keys in (_tokens(data)[0], _grams(data))]
            if sum(len(k) for k, _ in held) > 2 * HELD_KEYS:
                held = [_merge(*map(np.concatenate, zip(*held)))]
                if len(held[0][0]) > HELD_KEYS:
                    yield from flush()
        if held:
            held = [_merge(*map(np.concatenate, zip(*held)))]
            yield from flush()

    counted = (
        with_python_workers(texts.select("text")).mapInArrow(run, PACKED_COUNTS)
        .groupBy("part").applyInArrow(lambda packed: pa.table(add_counts(packed), names=["key", "n"]), "key long, n long")
    )
    # In the order of a hash, as learning needs n-grams of all kinds side by side.
    return counted.repartition("key").sortWithinPartitions(F.xxhash64("key"))


def _fill_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of 0 and 1 per slot, from n-grams; gives each block's used slots."""
    counts = np.zeros((ORDERS * TABLE_SLOTS, 2), dtype=np.float32)
    for batch in batches:
        grams, times = batch.column(0).to_numpy().view(np.uint64), batch.column(1).to_numpy()
        order = np.argsort(grams)
        times = np.tile(times[order].astype(np.float32), ORDERS)
        for slots, truth in _bits(grams[order]):
            np.add.at(counts.reshape(-1), (slots * 2 + truth).ravel(), times)
    for block, part in enumerate(np.split(counts, len(counts) // BLOCK_SLOTS)):
        used = np.flatnonzero(part.any(axis=1))
        if len(used):
            yield pa.RecordBatch.from_pydict({"block": [block], "slots": [used.astype(np.uint16).tobytes()], "counts": [part[used].tobytes()]})


def _add_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds up the counts of each block, from rows sorted by block."""
    current, total = None, np.zeros((BLOCK_SLOTS, 2), dtype=np.float32)

    def packed() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"block": [current], "packed": [pa.compress(total.tobytes(), "zstd", asbytes=True)]})

    for batch in batches:
        for block, slots, counts in zip(*batch.columns):
            if block.as_py() != current:
                if current is not None:
                    yield packed()
                current = block.as_py()
                total[:] = 0
            total[np.frombuffer(slots.as_buffer(), dtype=np.uint16)] += np.frombuffer(counts.as_buffer(), dtype=np.float32).reshape(-1, 2)
    if current is not None:
        yield packed()


def count_slots(grams: DataFrame) -> list[tuple[int, bytes]]:
    """The slot table of all n-grams (key, n), as numbered, compressed blocks.

    Its size is fixed, whatever the corpus.
    """
    # N-grams that share three bytes of context share most slots, so keeping
    # them together leaves few slots to be added up between tasks.
    by_context = grams.repartition(F.shiftright("key", 8 * (LONGEST - 2)))
    filled = by_context.mapInArrow(_fill_slots, "block long, slots binary, counts binary")
    added = filled.repartition("block").sortWithinPartitions("block").mapInArrow(_add_blocks, "block long, packed binary")
    return [(r["block"], bytes(r["packed"])) for r in added.collect()]


def _unpacked(blocks: list[tuple[int, bytes]]) -> Iterator[tuple[slice, np.ndarray]]:
    """Places and counts of each block's slots."""
    for block, packed in blocks:
        counts = np.frombuffer(pa.decompress(packed, BLOCK_SLOTS * 8, "zstd"), dtype=np.float32)
        yield slice(block * BLOCK_SLOTS, (block + 1) * BLOCK_SLOTS), counts.reshape(-1, 2)


def train_mixer(grams: DataFrame, blocks: Broadcast) -> Mixer:
    """Fits mixer and map to n-gram counts (key, n) of the whole corpus.

    Only a few thousand numbers reach the driver: the weights that each task
    learnt, averaged, and the map's counts, added up.
    """

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((ORDERS * TABLE_SLOTS, 2), dtype=np.float32)
        for place, part in _unpacked(blocks.value):
            counts[place] = part
        own, seen, total = Mixer.fresh(), np.zeros((8, 2 * BUCKETS)), 0
        for batch in batches:
            seen += own.learn(counts, batch.column(0).to_numpy().view(np.uint64), batch.column(1).to_numpy())
            total += len(batch)
        if total:
            values = np.concatenate([own.weights.ravel() * float(total), seen.ravel(), [total]])
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values)], names=["place", "value"])

    mixer = Mixer.fresh()
    learnt = grams.mapInArrow(learn, "place long, value double").groupBy("place").agg(F.sum("value").alias("value"))
    if rows := learnt.collect():
        values = np.zeros(len(rows))
        for r in rows:
            values[r["place"]] = r["value"]
        size = mixer.weights.size
        mixer.weights = (values[:size] / values[-1]).reshape(mixer.weights.shape).astype(np.float32)
        zeros, ones = values[size:-1].reshape(8, 2, BUCKETS).transpose(1, 0, 2)
        mixer.refined = (ones + 10 * mixer.refined) / (zeros + ones + 10)
    return mixer


def score_texts(documents: DataFrame, training: DataFrame, max_sent_words: int = MAX_SENT_WORDS) -> DataFrame:
    """One row per document; the model learns from all of ``training``'s texts.

    Columns: doc_id; n_tokens (words and one end); n_known, those that occur
    in training; train_tokens; base_score, the log10 probability by smoothed
    word frequency; score, the log10 probability of the text by the bit model;
    bits_per_byte. NULL texts are empty, repeated rows are scored each, and an
    empty ``training`` gives every bit even odds.
    """
    spark = documents.sparkSession
    counts = stored(count_corpus(training), "corpus-counts")
    words, grams = counts.where("key < 0"), counts.where("key >= 0")
    total = words.agg(F.count("*").alias("kinds"), F.coalesce(F.sum("n"), F.lit(0)).alias("tokens")).first()
    blocks = spark.sparkContext.broadcast(count_slots(grams))
    mixer = train_mixer(grams, blocks)
    # Half precision does for predictions and takes a quarter of the counts' room.
    table = np.zeros(ORDERS * TABLE_SLOTS, dtype=np.float16)
    for place, part in _unpacked(blocks.value):
        table[place] = log_odds(part[:, 0], part[:, 1])
    blocks.destroy()
    table_sent = spark.sparkContext.broadcast(table)
    row = unused_name(documents, "row_key")
    log_of = lambda c: np.log10((c + 0.1) / (total["tokens"] + 0.1 * (total["kinds"] + 1)))
    kind = documents.schema["doc_id"].dataType.simpleString()
    sent: Broadcast | None = None
    if total["kinds"] <= max_sent_words:
        words_table = words.toArrow()
        keys = words_table.column("key").to_numpy().view(np.uint64)
        order = np.argsort(keys)
        sent = spark.sparkContext.broadcast((keys[order], words_table.column("n").to_numpy()[order]))
    else:
        documents = with_row_key(documents, row)
    columns = [F.col(row) if sent is None else F.lit(0).cast("long").alias(row), "doc_id", "text"]
    names = ["row", "doc_id", "n_tokens", "n_known", "base_score", "score", "n_bytes"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prices = Prices(mixer, table_sent.value)
        for batch, data in _slices(batches, 2):
            sizes = np.array([len(d) + 1 for d in data])
            scores = np.add.reduceat(prices.of(_grams(data)), np.cumsum(sizes) - sizes)
            tokens, n = _tokens(data)
            known, base = np.zeros(len(n), dtype=np.int64), np.zeros(len(n))
            if sent:
                keys, of = np.unique(tokens, return_inverse=True)
                all_keys, all_counts = sent.value
                count = np.zeros(len(keys), dtype=np.int64)
                if len(all_keys):
                    at = np.minimum(np.searchsorted(all_keys, keys), len(all_keys) - 1)
                    count = np.where(all_keys[at] == keys, all_counts[at], 0)
                first = np.cumsum(n) - n
                known = np.add.reduceat((count > 0).astype(np.int64)[of], first)
                base = np.add.reduceat(log_of(count)[of] if total["tokens"] else np.zeros(len(of)), first)
            columns = [pa.array(x) for x in (n, known, base, scores, sizes - 1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns], names=names)

    scored = with_python_workers(documents.select(*columns)).mapInArrow(
        run, f"row long, doc_id {kind}, n_tokens long, n_known long, base_score double, score double, n_bytes long"
    )
    if sent is None:
        scored = scored.drop("n_known", "base_score").join(_word_scores(documents, row, words, log_of(0), total), "row")
    bits = -F.col("score") / np.log10(2) / F.greatest(F.col("n_bytes"), F.lit(1))
    return scored.select(
        "doc_id", "n_tokens", "n_known", F.lit(total["tokens"]).cast("long").alias("train_tokens"), "base_score", "score", bits.alias("bits_per_byte")
    )


def _word_scores(documents: DataFrame, row: str, words: DataFrame, unknown: float, total) -> DataFrame:
    """n_known and base_score per row by a join, for a vocabulary of any size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                tokens, times = np.unique(_tokens([_bytes(text.as_py())])[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([key] * len(tokens), pa.int64()), pa.array(tokens.view(np.int64)), pa.array(times)], names=["row", "key", "times"])

    tokens = with_python_workers(documents.select(row, "text")).mapInArrow(run, "row long, key long, times long")
    log = F.log10((F.col("n") + 0.1) / (total["tokens"] + 0.1 * (total["kinds"] + 1)))
    known = F.when(F.col("n").isNull(), 0).otherwise(F.col("times"))
    return tokens.join(words, "key", "left").groupBy("row").agg(
        F.sum(known).alias("n_known"), F.sum(F.col("times") * F.coalesce(log, F.lit(float(unknown)))).alias("base_score")
    )
