"""Language identification with one character model per language.

Each model is an interpolated Kneser-Ney n-gram model, kept in sorted arrays of
n-gram hashes. A text gets the language whose model has the lowest
cross-entropy per character, unless even that is higher than what texts of the
language have.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteolake.llm.common import with_python_workers

ORDER = 4
# The models are fitted on about so many texts of each language, whole ones.
TEXTS_PER_LANGUAGE = 1_500
CALIBRATION_SHARE = 5  # every fifth of them sets the confidence and rejection
REJECTED_SHARE = 0.001  # of the calibration texts
CHUNK = 1 << 20
UNKNOWN = "und"

_ODD = np.array([xxhash.xxh64_intdigest(bytes([i])) | 1 for i in range(8)], dtype=np.uint64)


@lru_cache(1)
def _letters() -> np.ndarray:
    """Per code point its lower-case letter's, or 0 for what is no letter."""
    table = np.zeros(0x110000, dtype=np.uint32)
    for i in range(0x110000):
        c = chr(i)
        if c.isalpha():
            table[i] = ord(c.lower()[0])
    return table


def letter_codes(text: str) -> np.ndarray:
    """Lower-case letters, with one 0 before, between and after words."""
    codes = _letters()[np.frombuffer(text.encode("utf-32-le", "replace"), dtype=np.uint32)]
    codes = np.concatenate([[0], codes, [0]]).astype(np.uint64)
    return codes[np.r_[True, (codes[1:] != 0) | (codes[:-1] != 0)]]


def gram_hashes(grams: np.ndarray) -> np.ndarray:
    """A hash per row of a matrix whose columns are an n-gram's letters."""
    mixed = np.full(len(grams), grams.shape[1], dtype=np.uint64)
    for k in range(grams.shape[1]):
        mixed += (grams[:, k] + np.uint64(1)) * _ODD[k]
    return (mixed ^ (mixed >> np.uint64(29))) * _ODD[7]


def _find(table: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(table, hashes), len(table) - 1)
    return at, table[at] == hashes


class KneserNey:
    """Interpolated Kneser-Ney probabilities of one language's n-grams."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray, letters: int):
        """``letters`` is the size of the alphabet that all languages share."""
        self.uniform = 1.0 / (letters + 1)
        levels = [(grams, counts.astype(float))]
        while levels[-1][0].shape[1] > 1:
            # A shorter n-gram counts once for each letter that precedes it.
            shorter, n = np.unique(levels[-1][0][:, 1:], axis=0, return_counts=True)
            levels.append((shorter, n.astype(float)))
        self.levels: list[tuple[np.ndarray, ...]] = []
        for grams, counts in reversed(levels):
            once, twice = (counts == 1).sum(), (counts == 2).sum()
            discount = once / (once + 2 * twice) if once and twice else 0.5
            _, group = np.unique(gram_hashes(grams[:, :-1]), return_inverse=True)
            total, kinds = np.bincount(group, counts), np.bincount(group)
            rest = discount * kinds / total
            p = (counts - discount) / total[group] + rest[group] * self.probabilities(grams[:, 1:])
            order = np.argsort(hashes := gram_hashes(grams))
            histories, first = np.unique(gram_hashes(grams[:, :-1]), return_index=True)
            self.levels.append((hashes[order], p[order], histories, rest[group[first]]))

    def probabilities(self, grams: np.ndarray) -> np.ndarray:
        """Of each n-gram's last letter after the others."""
        n = grams.shape[1]
        if not n:
            return np.full(len(grams), self.uniform)
        hashes, p, histories, rest = self.levels[n - 1]
        at, seen = _find(hashes, gram_hashes(grams))
        result = p[at]
        if not seen.all():
            unseen = grams[~seen]
            of, known = _find(histories, gram_hashes(unseen[:, :-1]))
            result[~seen] = np.where(known, rest[of], 1.0) * self.probabilities(unseen[:, 1:])
        return result


class LanguageModels:
    """The models of all languages over one sorted array of n-gram hashes."""

    def __init__(self, grams: dict[str, tuple[np.ndarray, np.ndarray]]):
        self.languages = sorted(grams)
        every = np.unique(np.concatenate([g for g, _ in grams.values()]), axis=0)
        letters = len(np.unique(every))
        self.models = [KneserNey(*grams[lang], letters) for lang in self.languages]
        hashes = gram_hashes(every)
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.logs = np.log(np.stack([m.probabilities(every) for m in self.models], axis=1))[order].astype(np.float32)
        self.sharpness, self.limits = 10.0, np.full(len(self.languages), np.inf)

    def cross_entropies(self, text: str) -> np.ndarray | None:
        """Per language, nats per letter; None for a text without letters."""
        codes = letter_codes(text)
        if len(codes) < 2:
            return None
        codes = np.concatenate([np.zeros(ORDER - 2, dtype=np.uint64), codes])
        total = np.zeros(len(self.languages))
        for start in range(0, len(codes) - ORDER + 1, CHUNK):
            grams = np.lib.stride_tricks.sliding_window_view(codes[start : start + CHUNK + ORDER - 1], ORDER)
            at, seen = _find(self.hashes, gram_hashes(grams))
            total += self.logs[at[seen]].sum(axis=0, dtype=float)
            if not seen.all():
                total += [np.log(m.probabilities(grams[~seen])).sum() for m in self.models]
        return -total / (len(codes) - ORDER + 1)

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, confidence from 0 to 1, and whether to reject the text."""
        entropies = self.cross_entropies(text or "") if self.languages else None
        if entropies is None:
            return UNKNOWN, 0.0, True
        best = int(entropies.argmin())
        confidence = 1 / np.exp(self.sharpness * (entropies[best] - entropies)).sum()
        return self.languages[best], float(confidence), bool(entropies[best] > self.limits[best])

    def calibrate(self, labels: list[str], entropies: np.ndarray) -> None:
        """Fits the confidence to be right as often as it says, and the limits."""
        truth = np.array([self.languages.index(x) for x in labels])
        own = entropies[np.arange(len(truth)), truth]
        loss = {s: np.log(np.exp(s * (own[:, None] - entropies)).sum(axis=1)).mean() for s in (1, 2, 5, 10, 20, 50)}
        self.sharpness = float(min(loss, key=loss.get))
        for i in range(len(self.languages)):
            if (truth == i).any():
                self.limits[i] = np.quantile(own[truth == i], 1 - REJECTED_SHARE)


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            codes = np.concatenate([np.zeros(ORDER - 2, dtype=np.uint64), letter_codes(text.as_py())])
            if len(codes) > ORDER:
                high, low = (codes[:-3] << 32 | codes[1:-2]), (codes[2:-1] << 32 | codes[3:])
                pairs, n = np.unique(np.stack([high, low]), axis=1, return_counts=True)
                columns = [pa.array([lang] * len(n)), *(pa.array(x.astype(np.int64)) for x in (*pairs, n))]
                yield pa.RecordBatch.from_arrays(columns, names=["lang", "high", "low", "n"])


def train(labelled: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModels:
    """Fits the models on a bounded sample of ``labelled`` (doc_id, text, lang).

    The sample takes about ``texts_per_language`` texts of each language, by a
    hash of their ids; rows with NULL text or lang are left out. Its n-grams
    are counted on the executors; their distinct ones make the models.
    """
    labelled = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "text", "lang")
    steps = 1 << 30
    sizes = labelled.groupBy("lang").count()
    share = F.least(F.lit(1.0), texts_per_language / F.col("count")) * steps
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(steps))
    sample = labelled.join(F.broadcast(sizes.select("lang", share.alias("share"))), "lang").where(draw < F.col("share"))
    held = F.pmod(F.xxhash64(F.lit(1), "doc_id"), F.lit(CALIBRATION_SHARE)) == 0
    fitted = with_python_workers(sample.where(~held).select("lang", "text"))
    counts = fitted.mapInArrow(_count_grams, "lang string, high long, low long, n long")
    table = counts.groupBy("lang", "high", "low").agg(F.sum("n").alias("n")).toPandas().sort_values(["lang", "high", "low"])
    grams = {}
    for lang, rows in table.groupby("lang"):
        high, low = rows["high"].to_numpy().astype(np.uint64), rows["low"].to_numpy().astype(np.uint64)
        mask = np.uint64(0xFFFFFFFF)
        grams[lang] = np.stack([high >> np.uint64(32), high & mask, low >> np.uint64(32), low & mask], axis=1), rows["n"].to_numpy()
    if not grams:
        models = LanguageModels.__new__(LanguageModels)
        models.languages = []
        return models
    models = LanguageModels(grams)
    shared = labelled.sparkSession.sparkContext.broadcast(models)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(lang, e.tolist()) for lang, text in zip(*(c.to_pylist() for c in batch.columns)) if (e := shared.value.cross_entropies(text)) is not None]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*found)], names=["lang", "entropies"])

    measured = sample.where(held & F.col("lang").isin(*grams)).select("lang", "text").mapInArrow(measure, "lang string, entropies array<double>").collect()
    if measured:
        models.calibrate([r["lang"] for r in measured], np.array([r["entropies"] for r in measured]))
    return models


def identify(documents: DataFrame, models: LanguageModels) -> DataFrame:
    """doc_id, lang_pred, score (confidence, 0 to 1) and rejected per document.

    NULL texts and texts without letters are ``und``, with score 0. A rejected
    text keeps the nearest language in ``lang_pred``. Only doc_id and text are
    read; repeated rows are judged each.
    """
    shared = documents.sparkSession.sparkContext.broadcast(models)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = zip(*[shared.value.predict(t.as_py()) for t in batch.column(1)])
            columns = [pa.array(x, type=t) for x, t in zip(found, (pa.string(), pa.float64(), pa.bool_()))]
            if columns:
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", "lang_pred", "score", "rejected"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    rows = with_python_workers(documents.select("doc_id", "text"))
    return rows.mapInArrow(run, f"doc_id {kind}, lang_pred string, score double, rejected boolean")


def in_fold(doc_id: Column, folds: int) -> Column:
    """Whether crc32 of the id as text is divisible by ``folds``; NULL: no."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 0, F.lit(False))
