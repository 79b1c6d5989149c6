"""Finds benchmark questions in documents, re-parameterised ones included.

Numbers, units and names become typed placeholders, so that a question with
other values has the same template. Template windows are hash-joined with the
benchmark's; a match counts when its slots are filled consistently, that is,
when one value of the benchmark always stands for one value of the document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteolake.llm.common import let, stored

WINDOW_WORDS = 5
# Shorter items say too little to be looked for inside longer texts.
MIN_WORDS = 3
MIN_COVERED = 0.8

UNITS = (
    "mm", "cm", "m", "km", "inch", "inches", "feet", "ft", "yards", "mile", "miles", "meter", "meters", "metres",
    "mg", "g", "kg", "ounces", "oz", "pounds", "lb", "lbs", "tons",
    "ml", "l", "liter", "liters", "litres", "gallon", "gallons",
    "second", "seconds", "minute", "minutes", "hour", "hours", "day", "days", "week", "weeks", "month", "months",
    "year", "years", "dollar", "dollars", "cent", "cents", "euro", "euros", "percent", "mph", "km/h",
)


# Capitals say nothing at the start of a sentence, so a name is a capitalised
# word that follows another word of its sentence.
_NAME = r"\p{Lu}(?<=[\p{L}\p{N},;] \p{Lu})\p{Ll}\p{L}*"
_UNIT = r"(>[ -]?)(" + "|".join(UNITS) + r")(?!\p{L})"
_NUMBER = r"[0-9]+(?:[.,][0-9]+)*"
_BETWEEN_WORDS = r"[\x20\x09-\x0D.,;:!?()\"'’“”„«»¿¡\[\]{}*_/|-]+"


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, _BETWEEN_WORDS), "")


def template(text: Column) -> Column:
    """Lower-case words, with <name>, <number> and <unit> for values.

    A unit is one only after a number. Punctuation separates words.
    """
    text = F.lower(F.regexp_replace(F.coalesce(text, F.lit("")), _NAME, "<name>"))
    return _words(F.regexp_replace(F.regexp_replace(text, _NUMBER, "<number>"), _UNIT, "$1<unit>"))


def filled_template(text: Column) -> Column:
    """The words of :func:`template`, as <name=...>, <number=...>, <unit=...>.

    Separators inside a number become letters, so that it stays one word.
    """
    text = F.lower(F.regexp_replace(F.coalesce(text, F.lit("")), f"({_NAME})", "<name=$1>"))
    text = F.regexp_replace(F.regexp_replace(text, f"({_NUMBER})", "<number=$1>"), _UNIT, "$1<unit=$2>")
    return _words(F.regexp_replace(text, r"(?<=[0-9])[.,](?=[0-9][0-9.,]*>)", "d"))


def _windows(words: Column, lengths: tuple[int, ...] = (WINDOW_WORDS,)) -> Column:
    """Start and hash of all windows of the given numbers of words; a shorter text has one of each."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))

    def of(h: Column, length: int) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(h) - length, F.lit(0)))
        window = lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(length)])
        return F.transform(starts, lambda i: F.struct(i.alias("at"), window(i).alias("window")))

    return let(hashes, lambda h: F.concat(*[of(h, length) for length in lengths]))


def _key() -> Column:
    return F.xxhash64("doc_id", "text")


def find_leaks(documents: DataFrame, benchmark: DataFrame, min_covered: float = MIN_COVERED) -> DataFrame:
    """One row per document and benchmark item found in it.

    Columns: doc_id, doc_key (a hash of the row's id and text), item_id,
    covered (the share of the item's words that lie in matching windows, at
    least ``min_covered``), changed_values (whether the document holds other
    names, numbers or units than the benchmark).

    A match whose values are not consistent is left out: each value of the
    benchmark must stand for one value of the document throughout. Each place
    that an item may start from is judged by the windows in line with it, so
    other sentences with the same template don't matter. An item may be spread
    over twice its own length. Where a document holds an item more than once,
    ``covered`` is that of the fullest match, and ``changed_values`` is false if
    one match has the benchmark's values.

    ``benchmark`` has item_id and text; of repeated item_ids one text counts.
    Items of one or two words match documents that hold nothing else.
    Texts without words match nothing, and rows with equal doc_id and text
    give one result. All joins are equi-joins that Spark turns into broadcasts
    only where one side is small.
    """
    text = F.col("text")
    items = stored(
        benchmark.dropDuplicates(["item_id"])
        .select("item_id", template(text).alias("words"), filled_template(text).alias("item_filled"))
        .where(F.size("words") > 0),
        "benchmark-items",
    )
    item_windows = stored(
        items.select("item_id", F.size("words").alias("item_words"), F.inline(_windows(F.col("words"))).alias("item_at", "window")),
        "benchmark-windows",
    )
    # Items of three or four words are single windows, shorter than the others.
    short = items.select(F.size("words").alias("size")).where(F.col("size").between(MIN_WORDS, WINDOW_WORDS - 1)).distinct().collect()
    lengths = (WINDOW_WORDS, *sorted(row["size"] for row in short))
    windows = documents.select("doc_id", _key().alias("doc_key"), F.inline(_windows(template(text), lengths)).alias("doc_at", "window"))
    pair = ["doc_id", "doc_key", "item_id", "item_words"]
    # Sections of a document overlap by half, so that one of them holds all of a match.
    length = 2 * F.greatest("item_words", F.lit(WINDOW_WORDS))
    section = F.floor(F.col("doc_at") / length)
    place = F.struct("item_at", "doc_at")
    places = (
        windows.join(item_windows, "window")
        .select(*pair, place.alias("place"), F.explode(F.array(section, section - 1)).alias("section"))
        .groupBy(*pair, "section")
        .agg(F.collect_set("place").alias("places"))
    )
    coverage = lambda places: F.least(
        F.size(F.array_distinct(F.flatten(F.transform(places, lambda p: F.sequence(p["item_at"], p["item_at"] + WINDOW_WORDS - 1))))),
        F.col("item_words"),
    ) / F.col("item_words")
    # From each start, a window counts where it lies closest to its due place:
    # once no further off than an item may lack words, once anywhere near.
    starts = F.array_distinct(F.transform("places", lambda p: p["doc_at"] - p["item_at"]))
    slack = F.array(F.ceil(F.col("item_words") * (1 - min_covered)), F.col("item_words").cast("long"))
    off = F.abs(F.col("place.doc_at") - F.col("place.item_at") - F.col("start"))
    run = [*pair, "section", "start", "slack"]
    found = stored(
        places.where(coverage(F.col("places")) >= min_covered)
        .withColumn("start", F.explode(starts))
        .withColumn("slack", F.explode(slack))
        .withColumn("place", F.explode("places"))
        .where(off <= F.col("slack"))
        .groupBy(*run, F.col("place.item_at").alias("item_at"))
        .agg(F.min_by("place.doc_at", F.struct(off, "place.doc_at")).alias("doc_at"))
        .groupBy(*run)
        .agg(F.sort_array(F.collect_list(place)).alias("places"))
        .withColumn("covered", coverage(F.col("places")))
        .where(F.col("covered") >= min_covered)
        .groupBy("doc_id", "doc_key", "item_id")
        .agg(F.collect_set(F.struct("covered", "places")).alias("runs")),
        "benchmark-matches",
    )

    # Only matches with items that hold values need the documents' values.
    has_values = F.exists("item_filled", lambda w: F.startswith(w, F.lit("<")))
    result = ["doc_id", "doc_key", "item_id"]
    without = found.join(items.where(~has_values), "item_id").select(
        *result, F.array_max("runs.covered").alias("covered"), F.lit(False).alias("changed_values")
    )
    texts = documents.select(_key().alias("doc_key"), "text").alias("d")
    matched = found.join(items.where(has_values).select("item_id", "item_filled"), "item_id").join(texts, "doc_key")
    aligned = lambda p, k: F.struct(
        F.get("item_filled", p["item_at"] + k).alias("asked"), F.get("doc_filled", p["doc_at"] + k).alias("held")
    )
    pairs = lambda places: F.flatten(F.transform(places, lambda p: F.array(*[aligned(p, k) for k in range(WINDOW_WORDS)])))
    values = lambda places: F.array_distinct(F.filter(pairs(places), lambda v: F.startswith(v["asked"], F.lit("<"))))
    compared = (
        matched.withColumn("doc_filled", filled_template(text))
        .select(*result, F.explode(F.transform("runs", lambda r: F.struct(r["covered"].alias("covered"), values(r["places"]).alias("values")))).alias("run"))
        .select(*result, "run.*")
        .where(F.size("values") == F.size(F.array_distinct("values.asked")))
        .select(*result, "covered", F.exists("values", lambda v: v["asked"] != v["held"]).alias("changed_values"))
        .groupBy(*result)
        .agg(F.max("covered").alias("covered"), F.min("changed_values").alias("changed_values"))
    )
    return without.union(compared)


def drop_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``documents`` that hold no benchmark item, unchanged."""
    leaked = stored(find_leaks(documents, benchmark).select("doc_key").distinct(), "leaked-documents")
    key = F.xxhash64(documents["doc_id"], documents["text"])
    return documents.join(leaked, key == leaked["doc_key"], "left_anti")
