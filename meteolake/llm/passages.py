"""Finds passages that repeat, nearly word for word, in several documents.

Compact windows: under one hash function, all word sequences of a document
whose min-hash is the same form a few windows, the nodes of a Cartesian tree
over the hashes (Peng, Wang and Deng, "Near-Duplicate Sequence Search at Scale
for Large Language Model Memorization Evaluation", 2023). Documents that share
a long passage share windows under most hash functions. Where the windows of two
functions overlap far enough to hold a passage, their min-hashes together sign
it; an equi-join on these signatures finds texts that agree under two functions
in one place, and comparing the words around it then settles each pair. Texts
with one signature are compared with the first of them; where that one is not
like all others, these are compared with each other as well.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.llm.common import stored, unused_name, with_python_workers, with_row_key, word_hashes

PASSAGE_WORDS = 50
SHINGLE_WORDS = 5
SIMILARITY = 0.8
HASH_FUNCTIONS = 4

# Shingles in a passage: the length of the window that slides over them.
SPAN = PASSAGE_WORDS - SHINGLE_WORDS + 1
# Passages around a window's centre reach no further than this to either side.
REACH = SPAN - 1
COMPARED_AT_ONCE = 1 << 14
# Texts with one signature that a task compares with each other, or with as many others.
GROUP_TEXTS = 2000
# Words that one of two similar passages may have more than the other.
EXTRA_WORDS = 2

# Each hash function is paired with the next.
_FIRST = np.arange(HASH_FUNCTIONS)
_SECOND = (_FIRST + 1) % HASH_FUNCTIONS
_ODD = np.array([xxhash.xxh64_intdigest(bytes([i])) | 1 for i in range(16)], dtype=np.uint64)
_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingle_hashes(text: str | None) -> np.ndarray:
    """A hash of every five-word shingle, in order; A-Z count as lower case."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    hashes = word_hashes(words)
    n = len(words) - SHINGLE_WORDS + 1
    total = np.zeros(max(n, 0), dtype=np.uint64)
    for i in range(SHINGLE_WORDS if n > 0 else 0):
        total += hashes[i : i + n] * _ODD[i]
    return total ^ (total >> np.uint64(31))


def _slide(values: np.ndarray, length: int, combine: np.ufunc) -> np.ndarray:
    """``combine`` over every run of ``length`` columns, by doubling."""
    done = 1
    while done < length:
        step = min(done, length - done)
        values = combine(values[:, : values.shape[1] - step], values[:, step:])
        done += step
    return values


def compact_windows(shingles: np.ndarray, search: int = 0) -> tuple[np.ndarray, ...]:
    """The windows that hold a whole passage, by hash function and place.

    Gives the function, min-hash and centre of each, and the first passage
    whose min-hash it is. Each ``search`` has hash functions of its own.
    """
    n = len(shingles)
    own = _ODD[:HASH_FUNCTIONS, None] * np.uint64(2 * search + 1)
    hashes = (shingles ^ own) * _ODD[-HASH_FUNCTIONS:, None]
    hashes ^= hashes >> np.uint64(32)
    # A centre is the least hash of some passage around it.
    least = np.zeros((HASH_FUNCTIONS, n + SPAN - 1), dtype=np.uint64)
    least[:, SPAN - 1 : n] = _slide(hashes, SPAN, np.minimum)
    functions, centres = np.nonzero(_slide(least, SPAN, np.maximum) == hashes)
    values = hashes[functions, centres]
    # A window starts after the nearest lower hash before its centre.
    left = np.maximum(centres - REACH, 0)
    unsettled, back = np.arange(len(centres)), 0
    while len(unsettled):
        back += 1
        unsettled = unsettled[unsettled >= back]
        before = unsettled - back
        near = (functions[before] == functions[unsettled]) & (centres[before] >= left[unsettled])
        unsettled, before = unsettled[near], before[near]
        lower = values[before] <= values[unsettled]
        left[unsettled[lower]] = centres[before[lower]] + 1
        unsettled = unsettled[~lower]
    return functions, values, centres, left


def signatures(shingles: np.ndarray, search: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The min-hashes of each passage under two functions, as one number, and a place.

    The place is the first function's centre, the same shingle in every text
    with this signature. A signature that a text has several times counts once.
    """
    if len(shingles) < SPAN:
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    functions, values, centres, first = compact_windows(shingles, search)
    # Passages that start between two of these have the same windows.
    starts = np.unique(first)
    ends = np.searchsorted(functions, np.arange(HASH_FUNCTIONS + 1))
    window = np.array([a + np.searchsorted(first[a:b], starts, side="right") - 1 for a, b in zip(ends, ends[1:])])
    signs = values[window[_FIRST]] * _ODD[0] + values[window[_SECOND]] + _ODD[_FIRST, None]
    # With one centre for both, a single common phrase would do.
    apart = centres[window[_FIRST]] != centres[window[_SECOND]]
    signs, places = np.unique((signs ^ (signs >> np.uint64(29)))[apart], return_index=True)
    return signs.view(np.int64), centres[window[_FIRST]][apart][places]


_ROWS = ["key", "row", "other", "place"]
_FOUND = ["row", "other", "first_word", "n_words", "first_char", "n_chars"]


def _batch(columns: list[np.ndarray], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.asarray(c, dtype=np.int64)) for c in columns], names=names)


def _link(key: np.ndarray, row: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The first entry of each key, and links of the others to it, from entries sorted by key and row.

    A link has the later row, the first one and the distance between the
    places. As the least row always comes first, copies of a passage are
    linked to the same text.
    """
    new = np.r_[True, key[1:] != key[:-1]][: len(key)]
    first = np.flatnonzero(new)[np.cumsum(new) - 1]
    linked = row != row[first]
    links = np.stack([row, row[first], place - place[first]])[:, linked]
    return np.flatnonzero(new), list(np.unique(links, axis=1)) if linked.any() else []


def _signatures_of_documents(batches: Iterator[pa.RecordBatch], search: int) -> Iterator[pa.RecordBatch]:
    """Signatures to be joined, and links between documents of the same batch.

    Only the first entry of each signature in a batch goes to the join. A
    passage that a large share of all documents holds thus sends one row per
    batch to its key, not one per document. Links pass through the same
    exchange under keys of their own; a signature has its own row as ``other``.
    Signatures come in order of their rows: the exchange compresses numbers that
    repeat from one to the next.
    """
    for batch in batches:
        keys, rows, places = [np.empty(0, dtype=np.int64)], [np.empty(0, dtype=np.int64)], [np.empty(0, dtype=np.int64)]
        for row, text in zip(batch.column(0).to_numpy(), batch.column(1)):
            key, place = signatures(shingle_hashes(text.as_py()), search)
            keys.append(key)
            places.append(place)
            rows.append(np.full(len(key), row))
        key, row, place = map(np.concatenate, (keys, rows, places))
        order = np.lexsort((row, key))
        key, row, place = key[order], row[order], place[order]
        first, links = _link(key, row, place)
        first = first[np.argsort(row[first], kind="stable")]
        yield _batch([key[first], row[first], row[first], place[first]], _ROWS)
        if links:
            yield _batch([links[0] * 31 + links[2], *links], _ROWS)


def _links_of_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between texts with one signature, from rows sorted by key and row.

    The first entry of the last key is kept, as it may go on in the next batch.
    """
    held = [np.empty(0, dtype=np.int64)] * 3
    for batch in batches:
        key, row, other, place = (batch.column(i).to_numpy() for i in range(4))
        ready = row != other
        if ready.any():
            yield _batch([row[ready], other[ready], place[ready]], _ROWS[1:])
        fresh = [c[~ready] for c in (key, row, place)]
        if len(fresh[0]):
            key, row, place = map(np.concatenate, zip(held, fresh))
            first, links = _link(key, row, place)
            held = [key[first[-1:]], row[first[-1:]], place[first[-1:]]]
            if links:
                yield _batch(links, _ROWS[1:])


def _similar(shared: np.ndarray, length: np.ndarray | int) -> np.ndarray:
    """Whether a passage is like one of ``length`` shingles, by those they share."""
    return shared >= SIMILARITY * (SPAN + length - shared)


def similar_passages(text: str, other: str, shifts: list[int]) -> list[tuple[int, int, int, int]]:
    """Passages of ``text`` that ``other`` holds too, after a full comparison.

    ``shifts`` are the distances between the places of shared windows. A
    passage of 50 words counts when the Jaccard similarity of its shingles
    with those of the matching passage of ``other``, which may be a few words
    longer or shorter, is at least 0.8; overlapping ones are merged. Gives first word, number of words, first character and number of
    characters of each.
    """
    a, b = shingle_hashes(text), shingle_hashes(other)
    return _passages(text, *_matches(a, b, shifts))


def _matches(a: np.ndarray, b: np.ndarray, shifts: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Whether ``b`` has each shingle of ``a`` at one of the ``shifts``, and at which."""
    n = len(a)
    same, shift_at = np.zeros(n, dtype=bool), np.zeros(n, dtype=np.int64)
    for shift in shifts:
        low, high = max(0, shift), min(n, len(b) + shift)
        if low < high:
            new = (a[low:high] == b[low - shift : high - shift]) & ~same[low:high]
            shift_at[low:high][new] = shift
            same[low:high] |= new
    return same, shift_at


def _passages(text: str, same: np.ndarray, shift_at: np.ndarray) -> list[tuple[int, int, int, int]]:
    """The similar passages of ``text``, from the shingles that match."""
    n = len(same)
    if n < SPAN:
        return []
    shared = np.convolve(same, np.ones(SPAN, dtype=np.int64), "valid")
    starts = np.flatnonzero(_similar(shared, shared))
    # The other passage ends where the shifts at both edges put it: a word more
    # in this text makes it shorter, a word less makes it longer.
    at = np.flatnonzero(same)
    if len(starts):
        low = starts - shift_at[at[np.searchsorted(at, starts)]]
        high = starts + SPAN - shift_at[at[np.searchsorted(at, starts + SPAN) - 1]]
        place = np.where(same, np.arange(n) - shift_at, -(1 << 40))
        good = np.zeros(len(starts), dtype=bool)
        for i in range(0, len(starts), COMPARED_AT_ONCE):
            part = slice(i, i + COMPARED_AT_ONCE)
            held = np.lib.stride_tricks.sliding_window_view(place, SPAN)[starts[part]]
            inside = np.count_nonzero((held >= low[part, None]) & (held < high[part, None]), axis=1)
            good[part] = _similar(inside, high[part] - low[part])
        starts = starts[good]
    if not len(starts):
        return []
    cuts = np.flatnonzero(np.diff(starts) > PASSAGE_WORDS) + 1
    words = [m.span() for m in _WORD.finditer(text)]
    found = []
    for run in np.split(starts, cuts):
        first, last = int(run[0]), int(run[-1]) + PASSAGE_WORDS - 1
        found.append((first, last - first + 1, words[first][0], words[last][1] - words[first][0]))
    return found


def _verify(batches: Iterator[pa.RecordBatch], search: int) -> Iterator[pa.RecordBatch]:
    """The passages that each pair of texts shares, and signatures that led to none.

    Such a signature has a row of its own, with no words and itself as ``first_word``.
    """
    last, b, signed = None, np.empty(0, dtype=np.uint64), None
    for batch in batches:
        rows = []
        for row, other, shifts, text, other_text in zip(*(batch.column(i).to_pylist() for i in range(5))):
            a = shingle_hashes(text)
            # The join leaves the pairs of one other text side by side.
            if other != last:
                last, b, signed = other, shingle_hashes(other_text), None
            same, shift_at = _matches(a, b, shifts)
            found = _passages(text, same, shift_at)
            rows += [(row, other, *passage) for passage in found]
            for first, n_words, _, _ in found:
                same[first : first + n_words - SHINGLE_WORDS + 1] = False
            if same.any():
                keys, places = signatures(a, search)
                keys = keys[same[places]]
                signed = signatures(b, search)[0] if signed is None else signed
                rows += [(row, other, key, 0, 0, 0) for key in keys[np.isin(keys, signed)].tolist()]
        if rows:
            yield _batch(list(zip(*rows)), _FOUND)


def _signed_places(batches: Iterator[pa.RecordBatch], search: int) -> Iterator[pa.RecordBatch]:
    """All signatures of each text and their places."""
    for batch in batches:
        for row, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            key, place = signatures(shingle_hashes(text.as_py()), search)
            yield _batch([key, np.full(len(key), row), place], ["key", "row", "place"])


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingles that passages around each place can hold, two bytes each; zero is beyond the text."""
    for batch in batches:
        keys, rows, places, around = [], [], [], []
        for row, text, signed in zip(*(batch.column(i).to_pylist() for i in range(3))):
            shingles = np.pad((shingle_hashes(text) % np.uint64(65_534)).astype(np.uint16) + np.uint16(1), REACH)
            for entry in signed:
                keys.append(entry["key"])
                rows.append(row)
                places.append(entry["place"])
                around.append(shingles[entry["place"] : entry["place"] + 2 * REACH + 1].tobytes())
        columns = [pa.array(c, pa.int64()) for c in (keys, rows, places)]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(around, pa.binary())], names=["key", "row", "place", "around"])


def _alike(one: np.ndarray, others: np.ndarray, extra: int) -> np.ndarray:
    """Which ``others``, one a column, hold a passage like one of ``one`` around the same shingle.

    On one side of that shingle ``one`` may have ``extra`` words more, from some word on.
    """
    same = others == one[:, None]
    found = np.zeros(others.shape[1], dtype=bool)
    if not extra:
        near = np.flatnonzero(same.view(np.uint8).sum(axis=0, dtype=np.uint8) >= SIMILARITY * SPAN)
        found[near] = _similar(_most_shared(same[:, near]), SPAN)
        return found
    moved = np.zeros(others.shape, dtype=bool)
    low, high = max(0, -extra), len(one) - max(0, extra)
    moved[low:high] = others[low:high] == one[low + extra : high + extra, None]
    near = np.flatnonzero(moved.any(axis=0))
    for side, length in ((slice(REACH, None), SPAN + extra), (slice(REACH), SPAN - extra)):
        held = same[:, near]
        held[side] |= moved[side, near]
        found[near] |= _similar(_most_shared(held), length) & moved[side, near].any(axis=0)
    return found


def _most_shared(same: np.ndarray) -> np.ndarray:
    """The most matching shingles that one passage of each text has."""
    total = np.zeros((len(same) + 1, same.shape[1]), dtype=np.uint8)
    np.cumsum(same, axis=0, dtype=np.uint8, out=total[1:])
    return (total[SPAN:] - total[:-SPAN]).max(axis=0, initial=0).astype(np.int64)


def _runs(around: np.ndarray, start: int) -> np.ndarray:
    """One number for the nine shingles from ``start`` on, for each text."""
    return (around[start : start + 9] * _ODD[:9, None]).sum(axis=0)


def _may_be_alike(around: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Numbers of each text; two texts are unlike if the first's left and the second's right ones all differ.

    Similar passages differ in one place at most, apart from their ends. They
    share the nine shingles before or after the common one or, if that place is
    next to it, those from the sixteenth on, moved by the extra words.
    """
    before, after = _runs(around, REACH - 9), _runs(around, REACH + 1)
    pairs = [(before, before), (after, after)]
    for start in (REACH - 24, REACH + 16):
        pairs += [(_runs(around, start), _runs(around, start + e)) for e in range(-EXTRA_WORDS, EXTRA_WORDS + 1)]
    return pairs


def link_alike(
    row: np.ndarray, place: np.ndarray, around: np.ndarray, runs: list[tuple[np.ndarray, np.ndarray]] | None = None
) -> list[tuple[int, int, int]]:
    """Links between texts with one signature, in order of their rows.

    ``around`` has the shingles around the signature's place, a column for each
    text; ``runs`` is what :func:`_may_be_alike` gives for them. Each two texts are
    compared, unless links join them already. A link has the later row, the
    earlier one and the distance between matching shingles.
    """
    group, links = np.arange(len(row)), []
    # Places beyond a text are like nothing.
    ones = np.where(around == 0, np.uint16(65_535), around)
    runs, step = runs or _may_be_alike(around), COMPARED_AT_ONCE // len(row) + 1
    for start in range(0, len(row), step):
        maybe = np.logical_or.reduce([b == a[start : start + step, None] for a, b in runs])
        maybe = np.triu(maybe, start + 1)
        for i in (start + np.flatnonzero(maybe.any(axis=1))).tolist():
            left = np.flatnonzero(maybe[i - start] & (group != group[i]))
            for extra in sorted(range(-EXTRA_WORDS, EXTRA_WORDS + 1), key=abs):
                if not len(left):
                    break
                alike = left[_alike(ones[:, i], around[:, left], extra)]
                links += [(row[j], row[i], place[j] - place[i] - e) for j in alike.tolist() for e in {0, extra}]
                if len(alike):
                    group[np.isin(group, group[alike])] = group[i]
                    left = left[group[left] != group[i]]
    return links


def _links_of_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between texts with one signature, from rows sorted by key, blocks and row.

    The rows of the last blocks are kept, as they may go on in the next batch.
    """
    held: list[pa.RecordBatch] = []

    def links(table: pa.Table) -> Iterator[pa.RecordBatch]:
        key, one, two, row, place = (table.column(i).to_numpy() for i in range(5))
        around = np.frombuffer(b"".join(table.column(5).to_pylist()), dtype=np.uint16).reshape(len(key), -1)
        new = (key[1:] != key[:-1]) | (one[1:] != one[:-1]) | (two[1:] != two[:-1])
        edges = [0, *(np.flatnonzero(new) + 1).tolist(), len(key)]
        runs = _may_be_alike(around.T)
        found = [
            link for a, b in zip(edges, edges[1:]) if b - a > 1
            for link in link_alike(row[a:b], place[a:b], np.ascontiguousarray(around[a:b].T), [(x[a:b], y[a:b]) for x, y in runs])
        ]
        if found:
            yield _batch(list(zip(*found)), ["row", "other", "shift"])

    for batch in batches:
        if not len(batch):
            continue
        blocks = np.stack([batch.column(i).to_numpy() for i in range(3)])
        last = int(np.argmax((blocks == blocks[:, -1:]).all(axis=0)))
        if last or (held and any(held[-1].column(i)[-1] != batch.column(i)[0] for i in range(3))):
            yield from links(pa.Table.from_batches([*held, batch.slice(0, last)]))
            held = []
        held.append(batch.slice(last))
    if held:
        yield from links(pa.Table.from_batches(held))


def _texts(documents: DataFrame, row_column: str) -> DataFrame:
    return documents.select(F.col(row_column).alias("row"), F.coalesce("text", F.lit("")).alias("text"))


def _linked_texts(texts: DataFrame, search: int) -> DataFrame:
    """Pairs of texts with equal signatures and the ``shifts`` between their places."""
    entries = with_python_workers(texts).mapInArrow(
        lambda batches: _signatures_of_documents(batches, search), ", ".join(f"{c} long" for c in _ROWS)
    )
    links = (
        entries.repartition("key").sortWithinPartitions("key", "row")
        .mapInArrow(_links_of_keys, "row long, other long, shift long")
    )
    return stored(links.groupBy("row", "other").agg(F.collect_set("shift").alias("shifts")), "passage-pairs")


def _compared(texts: DataFrame, pairs: DataFrame, search: int) -> DataFrame:
    """What :func:`_verify` finds in the texts of each pair."""
    others = texts.select(F.col("row").alias("other"), F.col("text").alias("other_text"))
    compared = pairs.join(texts, "row").join(others, "other").select("row", "other", "shifts", "text", "other_text")
    return stored(compared.mapInArrow(lambda batches: _verify(batches, search), ", ".join(f"{c} long" for c in _FOUND)), "compared")


def _links_within(texts: DataFrame, keys: DataFrame, search: int) -> DataFrame:
    """Pairs of similar texts with one of these signatures, as :func:`_linked_texts` has them.

    Texts with the same words around a signature are linked to the first of
    them, which alone is compared with the others. A common signature has its
    texts compared in blocks, by as many tasks as there are pairs of blocks.
    """
    signed = texts.mapInArrow(lambda batches: _signed_places(batches, search), "key long, row long, place long")
    signed = stored(signed.join(keys, "key", "left_semi"), "signatures")
    # Two texts alone have been compared already.
    several = signed.groupBy("key").agg(F.count("*").alias("n")).where("n > 2")
    signed = signed.join(several, "key", "left_semi").groupBy("row").agg(F.collect_list(F.struct("key", "place")).alias("signed"))
    entries = stored(
        texts.join(stored(signed, "signed-places"), "row").select("row", "text", "signed")
        .mapInArrow(_surroundings, "key long, row long, place long, around binary")
        .withColumn("words", F.xxhash64("around")),
        "surroundings",
    )
    first = stored(
        entries.groupBy("key", "words").agg(F.min(F.struct("row", "place", "around")).alias("first")).select("key", "words", "first.*"),
        "different-surroundings",
    )
    originals = first.select("key", "words", F.col("row").alias("other"), F.col("place").alias("other_place"))
    copies = entries.join(originals, ["key", "words"]).where("row > other").selectExpr("row", "other", "place - other_place AS shift")
    blocks = first.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key", F.ceil(F.col("n") / GROUP_TEXTS).alias("blocks"))
    block = F.pmod(F.xxhash64("row"), "blocks")
    alike = (
        first.join(blocks, "key").withColumn("block", block)
        .withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select("key", F.least("block", "with").alias("one"), F.greatest("block", "with").alias("two"), "row", "place", "around")
        .repartition("key", "one", "two").sortWithinPartitions("key", "one", "two", "row")
        .mapInArrow(_links_of_blocks, "row long, other long, shift long")
    )
    return stored(copies.union(alike).groupBy("row", "other").agg(F.collect_set("shift").alias("shifts")), "alike-pairs")


def _search(texts: DataFrame, search: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The texts that share signatures, their pairs, and the passages that these share."""
    pairs = _linked_texts(texts, search)
    linked = pairs.select("row").union(pairs.select("other")).distinct()
    texts = stored(texts.join(linked, "row", "left_semi"), "linked-texts")
    compared = _compared(texts, pairs, search)
    passages = compared.where("n_words > 0")
    unsettled = stored(compared.where("n_words = 0").select(F.col("first_word").alias("key")).distinct(), "unsettled-signatures")
    if not unsettled.isEmpty():
        pair, before = ["row", "other"], pairs.withColumnRenamed("shifts", "before")
        more = (
            _links_within(texts, unsettled, search).join(before, pair, "left")
            .withColumn("before", F.coalesce("before", F.array().cast("array<bigint>")))
            .where(F.size(F.array_except("shifts", "before")) > 0)
            .select(*pair, F.array_union("before", "shifts").alias("shifts"))
        )
        more = stored(more, "compared-again")
        passages = passages.join(more, pair, "left_anti").union(_compared(texts, more, search).where("n_words > 0"))
    return texts, pairs, passages


def repeated_passages(documents: DataFrame, row_column: str, search: int = 0) -> DataFrame:
    """One row per passage that a document shares with an ``other`` one.

    Columns: row and other (values of ``row_column``, unique longs), first_word,
    n_words, first_char, n_chars (positions in ``row``'s text, from 0).
    ``other`` is always less than ``row``. NULL and short texts have no passages.

    Texts that are like each other around a signature are joined by links, if
    not always directly: copies are linked to one of them rather than to each
    other, so links grow with the number of documents.
    """
    return _search(_texts(documents, row_column), search)[2]


def list_repeats(documents: DataFrame) -> DataFrame:
    """Repeated passages by doc_id: doc_id, other_doc_id, first_word, n_words.

    Each row says that the two documents share the passage. Repeated rows of a
    document count as documents of their own; NULL ids stay NULL.
    """
    row = unused_name(documents, "row_key")
    keyed = with_row_key(documents, row)
    found = stored(repeated_passages(keyed, row), "passages")
    ids = keyed.select(F.col(row).alias("row"), "doc_id")
    other_ids = ids.select(F.col("row").alias("other"), F.col("doc_id").alias("other_doc_id"))
    return found.join(ids, "row").join(other_ids, "other").select("doc_id", "other_doc_id", "first_word", "n_words")


def cut_repeats(documents: DataFrame) -> DataFrame:
    """``documents`` with each repeated passage left in one document only.

    The other texts lose the passage and go on after it; a document without
    any other word is dropped. All other rows and columns stay unchanged,
    except that ``n_chars``, if there is one, follows its text. Repeated rows
    count as documents of their own, NULL and empty texts stay, very long ones
    are searched whole, and an empty table stays empty.

    One search can miss repeats between texts that were linked to the same
    third one. Those texts are searched again after the cut, with other hash
    functions, until a search finds no repeat; the rest of the corpus is only
    read once more, to be joined with the new texts.
    """
    row = unused_name(documents, "row_key")
    keyed = with_row_key(documents, row)
    texts, edits = _texts(keyed, row), []
    spans = F.sort_array(F.collect_set(F.struct("first_char", (F.col("first_char") + F.col("n_chars")).alias("end_char"))))
    for search in count():
        texts, pairs, found = _search(texts, search)
        cuts = stored(found.groupBy("row").agg(spans.alias("cuts")), "passage-cuts")
        if cuts.isEmpty():
            break
        edits.append(stored(_without(texts.join(cuts, "row")), "edited-texts").withColumn("search", F.lit(search)))
        shared = pairs.groupBy("other").agg(F.count("*").alias("n")).where("n > 1")
        again = pairs.join(shared, "other").select("row").distinct()
        unchanged = texts.join(again, "row", "left_semi").join(cuts, "row", "left_anti")
        texts = unchanged.union(edits[-1].select("row", "text").join(again, "row", "left_semi"))
    if not edits:
        return documents
    last = reduce(DataFrame.union, edits).groupBy("row").agg(F.max_by("text", "search").alias("text"))
    return _with_texts(keyed, row, last).select(*[F.col(f"`{c}`") for c in documents.columns])


def _without(texts: DataFrame) -> DataFrame:
    """Row and text without its ``cuts``."""
    text = F.col("text")
    # Text between the end of all earlier cuts and the start of each next one.
    kept = F.aggregate(
        "cuts",
        F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("at")),
        lambda done, s: F.struct(
            F.concat(done["text"], F.substr(text, (done["at"] + 1).cast("int"), F.greatest(s["first_char"] - done["at"], F.lit(0)).cast("int"))).alias("text"),
            F.greatest(done["at"], s["end_char"]).alias("at"),
        ),
        lambda done: F.concat(done["text"], F.substr(text, (done["at"] + 1).cast("int"), F.length(text))),
    )
    return texts.select("row", kept.alias("text"))


def _with_texts(keyed: DataFrame, row: str, edited: DataFrame) -> DataFrame:
    """``keyed`` with the texts of ``edited``, without rows that these leave wordless."""
    name = unused_name(keyed, "edited")
    new = edited.select(F.col("row").alias(row), F.struct("text", F.length("text").alias("n_chars")).alias(name))
    columns = [
        F.when(F.col(name).isNull(), F.col(f"`{c}`")).otherwise(F.col(name)[c].cast(keyed.schema[c].dataType)).alias(c)
        if c in ("text", "n_chars") else F.col(f"`{c}`")
        for c in keyed.columns
    ]
    worded = F.col(name).isNull() | F.col(name)["text"].rlike(r"[^\x20\x09-\x0D]")
    return keyed.join(new, row, "left").where(worded).select(*columns)
