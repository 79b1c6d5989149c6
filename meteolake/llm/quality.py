"""Rule-based quality filter: a threshold table compiled into one projection.

Every measure is a built-in column expression over one document, so the filter
is a map over the scan: no shuffle and no user functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteolake.llm.common import WORD_BREAK, let, words

SYMBOLS = r"[#*$%&|<>]"
WINDOW = 5

# Frequent function words of English, French, German and Spanish.
STOP_WORD_LANGUAGES = ("en", "fr", "de", "es")
STOP_WORDS = (
    "the", "of", "and", "to", "a", "in", "is", "that", "it", "was", "for", "on", "are", "with", "as", "be", "at",
    "this", "by", "from", "or", "an", "not", "have",
    "le", "la", "les", "de", "des", "du", "et", "un", "une", "en", "est", "que", "qui", "pour", "dans", "pas", "au",
    "sur", "par", "avec", "elle", "il",
    "der", "die", "das", "und", "den", "dem", "von", "zu", "mit", "sich", "auf", "für", "ist", "nicht", "ein",
    "eine", "als", "auch", "es",
    "el", "los", "las", "y", "del", "se", "por", "con", "no", "su", "para", "al", "lo", "como",
)


@dataclass(frozen=True)
class Rule:
    """A document passes when ``low * whole - 1 <= part <= high * whole``.

    ``part`` and ``whole`` name measures of :func:`measure`. The one unit of
    grace below keeps a short text from failing for lack of a single word.
    A rule with ``languages`` holds for texts of these only.
    """

    name: str
    part: str
    whole: str
    low: float
    high: float
    languages: tuple[str, ...] | None = None


RULES = (
    Rule("mean_word_length", "word_chars", "n_words", 2.0, 15.0),
    Rule("symbols_per_word", "n_symbols", "n_words", 0.0, 0.1),
    Rule("capitals_per_character", "n_capitals", "word_chars", 0.0, 0.4),
    Rule("stop_words_per_word", "n_stop_words", "n_words", 0.01, 0.9, STOP_WORD_LANGUAGES),
    Rule("duplicate_lines_per_line", "n_dup_lines", "n_lines", 0.0, 0.5),
)


def _covered_words(hashes: Column) -> Column:
    """Words lying in a window whose hash occurs at least twice."""
    pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    repeated = let(
        pairs,
        lambda p: F.filter(
            p,
            lambda x, k: F.coalesce(x["h"] == F.get(p, k - 1)["h"], F.lit(False))
            | F.coalesce(x["h"] == F.get(p, k + 1)["h"], F.lit(False)),
        ),
    )
    starts = F.sort_array(F.transform(repeated, lambda x: x["i"]))
    # Each window adds the words up to the next repeated window's start.
    return let(
        starts,
        lambda s: F.aggregate(
            F.transform(s, lambda x, k: F.least(F.lit(WINDOW), F.coalesce(F.get(s, k + 1) - x, F.lit(WINDOW)))),
            F.lit(0).cast("long"),
            lambda total, n: total + n,
        ),
    )


def repeated_words(w: Column) -> Column:
    """How many words lie in five-word windows that occur twice or more."""
    window = lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(WINDOW)])
    hashes = F.transform(F.sequence(F.lit(0), F.size(w) - WINDOW), window)
    counted = let(
        hashes,
        lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long")).otherwise(_covered_words(h)),
    )
    return F.when(F.size(w) <= WINDOW, F.lit(0).cast("long")).otherwise(counted)


def measure(text: Column) -> Column:
    """All measures of a text as one struct of longs."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def of(w: Column, n_lines: Column) -> Column:
        fields = {
            "n_words": F.size(w),
            "word_chars": F.length(F.array_join(w, "")),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)),
            "n_lines": F.size(n_lines),
            "n_dup_lines": F.size(n_lines) - F.size(F.array_distinct(n_lines)),
            "n_repeat_words": repeated_words(w),
            "n_latin": F.regexp_count(text, F.lit(r"\p{IsLatin}")),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_stop_words": F.size(F.filter(w, lambda x: F.lower(x).isin(*STOP_WORDS))),
        }
        return F.struct(*[c.cast("long").alias(name) for name, c in fields.items()])

    return let(words(text), lambda w: let(lines, lambda n: of(w, n)))


def judge(text: Column, language: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Measures, ``base_failed``, ``kept`` and ``failed_rules`` as one struct.

    Rules for some languages also hold where ``language`` is NULL, if the text
    is mostly in Latin letters.
    """
    def holds(rule: Rule, m: Column) -> Column:
        if rule.languages is None:
            return F.lit(True)
        return F.coalesce(language.isin(*rule.languages), 2 * m["n_latin"] > m["word_chars"])

    def verdict(m: Column) -> Column:
        base_failed = (m["n_words"] < 10) | (100 * m["n_repeat_words"] > 20 * m["n_words"])
        failed = F.array_compact(
            F.array(*[
                F.when(holds(r, m) & ((m[r.part] < r.low * m[r.whole] - 1) | (m[r.part] > r.high * m[r.whole])), F.lit(r.name))
                for r in rules
            ])
        )
        measured = [m[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
        return F.struct(
            *measured,
            base_failed.alias("base_failed"),
            (~base_failed & (F.size(failed) == 0)).alias("kept"),
            failed.alias("failed_rules"),
        )

    return let(measure(text), verdict)


def _language(documents: DataFrame) -> Column:
    return documents["lang"].cast("string") if "lang" in documents.columns else F.lit(None).cast("string")


def score_quality(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per document with its measures and verdict.

    Columns: doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept, failed_rules. ``base_failed`` marks
    documents of fewer than ten words or with over a fifth of their words in
    repeated five-word windows; ``kept`` also needs every rule of ``rules``.

    A NULL or blank text has no words and fails; repeated rows are judged
    each; very long ones are judged whole. Stop words are only expected in
    languages that have a list, by ``lang`` if ``documents`` has it. Other
    columns are not read, and an empty table gives no rows.
    """
    return documents.select("doc_id", judge(F.col("text"), _language(documents), rules).alias("judged")).select("doc_id", "judged.*")


def keep_good(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of ``documents`` that pass, with their columns unchanged."""
    return documents.where(judge(documents["text"], _language(documents), rules)["kept"])
