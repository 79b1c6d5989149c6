"""Collocations against a plain Python version."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np

from meteolake.llm import collocations


def plain(rows, min_count, top):
    counts, words = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            w = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(w)
            for n in range(1, 5):
                counts.update((lang, tuple(w[i : i + n])) for i in range(len(w) - n + 1))
    found = {key: a for key, a in counts.items() if a >= min_count and len(key[1]) > 1}
    result = []
    for lang in words:
        rows = []
        for (of, phrase), a in found.items():
            inside = any(
                100 * b >= 80 * a and any(other[i : i + len(phrase)] == phrase for i in range(len(other) - len(phrase) + 1))
                for (l2, other), b in found.items() if l2 == lang and len(other) > len(phrase)
            )
            if of == lang and not inside:
                cuts = [(counts[lang, phrase[:k]], counts[lang, phrase[k:]]) for k in range(1, len(phrase))]
                score, _, l, r = min((2_000_000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(cuts))
                rows.append((-score, -a, " ".join(phrase).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(rows)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, l, r, words[lang], -score))
    return sorted(result)


def test_equals_plain_counting(spark):
    rng = np.random.RandomState(2)
    vocabulary = ["New", "york", "é", "the", "of", "of,", "a.b", "x", "\ty", "ÉA", "\x0b", "  ", "ß\n", "\x1f"]
    weights = np.array([6, 6, 2, 9, 5, 1, 1, 1, 1, 1, 1, 1, 1, 1]) / 37
    rows = [(("en", "fr", None)[i % 3], " ".join(rng.choice(vocabulary, 60, p=weights))) for i in range(90)]
    rows += [("en", "Red Hot chili peppers rule")] * 12 + [("en", None), (None, ""), ("xx", "..")]
    docs = spark.createDataFrame(rows, "lang string, text string").withColumn("phrase", collocations.F.lit(1)).repartition(4)
    # Shards of 2,000 bytes report every phrase; larger ones leave out what is rare in them.
    for shard_bytes in (2_000, 1 << 24):
        assert sorted(map(tuple, collocations.collocations(docs, 8, 40, shard_bytes).collect())) == plain(rows, 8, 40)
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_word_longer_than_a_chunk_is_one_word(spark):
    text = "so " + "Ab" * collocations.CHUNK + " it is"
    rows = collocations.phrase_counts(spark.createDataFrame([("en", text)] * 2, "lang string, text string"), 2).collect()
    assert {r["count"] for r in rows if r.phrase} == {2} and len(rows) == 11


def test_proposed_phrases_travel_packed():
    text = " ".join(f"w{i}" for i in range(5_000))
    texts = collocations.pa.record_batch({"lang": ["en"], "text": [text]})
    for total, parts in ((len(text), 1), (7 << 20, 4)):
        rows = [r for b in collocations._propose(iter([texts]), None, 0, total, 1 << 20) for r in b.to_pylist()]
        assert len(rows) == 2 * parts and {r["part"] for r in rows} == set(range(parts))
        assert sum(len(r["keys"]) for r in rows) == sum(len(r["counts"]) for r in rows) == 8 * 9_999
