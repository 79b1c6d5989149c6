"""Finds personal data in texts, with the place of every find.

Regular expressions propose spans; checksums (Luhn for cards, mod-97 for bank
accounts) and number ranges confirm them; words nearby raise the score of those
that have no checksum. Four kinds have a form that settles the matter and are
reported whenever it holds: email, ip, card and phone. The others (bank account,
national phone and social security numbers) need a score of ``THRESHOLD``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteolake.llm.common import with_python_workers

# All kinds; spans that start together are listed in this order.
KINDS = ("email", "ip", "card", "phone", "iban", "national_phone", "ssn")
SETTLED = KINDS[:4]
SPANS_TYPE = T.ArrayType(
    T.StructType().add("kind", "string").add("start", "long").add("end", "long").add("score", "double")
)

THRESHOLD = 0.5
CONTEXT_CHARS = 40

# Characters of an address before its @.
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only begin where its run of digits does, which keeps long runs linear.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
_NATIONAL_PHONE = re.compile(r"(?<![0-9+.-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9.-])")
_SSN = re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")

# Score without any context, and words within CONTEXT_CHARS that add 0.4 to it.
_SCORED = {
    "iban": (_IBAN, 0.6, {"iban", "account", "bank", "konto", "compte", "cuenta"}),
    "national_phone": (_NATIONAL_PHONE, 0.3, {"phone", "tel", "telephone", "call", "fax", "mobile", "telefon", "teléfono", "téléphone"}),
    "ssn": (_SSN, 0.3, {"ssn", "social", "security"}),
}
_WORD = re.compile(r"\w+")


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def mod_97(account: str) -> bool:
    """Whether a bank account number without blanks has a valid checksum."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        local = len(before) - len(before.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if local else None
        free = domain.end() if domain else at + 1
        if domain:
            yield at - local, free
        at = text.find("@", free)


def _settled(text: str) -> Iterator[tuple[str, int, int]]:
    """Matches of the four kinds whose form settles the matter."""
    for start, end in _emails(text):
        yield "email", start, end
    for m in _IP.finditer(text):
        parts = [part.lstrip("0") for part in m.group().split(".")]
        if all(len(part) < 3 or len(part) == 3 and part <= "255" for part in parts):
            yield "ip", *m.span()
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12:
            digits = m.group().replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and luhn(digits):
                yield "card", *m.span()
    for m in _PHONE.finditer(text):
        if 9 <= sum(map(m.group().count, "0123456789")) <= 15:
            yield "phone", *m.span()


def _scored(text: str) -> Iterator[tuple[str, int, int, float]]:
    """Matches of the other kinds that reach the threshold."""
    for kind, (pattern, score, hints) in _SCORED.items():
        for m in pattern.finditer(text):
            if kind == "iban" and not mod_97(m.group().replace(" ", "")):
                continue
            near = text[max(0, m.start() - CONTEXT_CHARS) : m.start()] + " " + text[m.end() : m.end() + CONTEXT_CHARS]
            total = score + 0.4 * (not hints.isdisjoint(_WORD.findall(near.lower())))
            if total >= THRESHOLD:
                yield kind, *m.span(), round(total, 2)


def find_spans(text: str | None) -> list[tuple[str, int, int, float]]:
    """Kind, start, end (exclusive, in characters) and score of every find, by place.

    Spans of one kind never overlap. Scored kinds give way to the settled
    ones where they overlap; of the latter, all are kept.
    """
    if not text:
        return []
    found = [(*span, 1.0) for span in _settled(text)]
    for kind, start, end, score in _scored(text):
        if not any(start < e and s < end for k, s, e, _ in found if k in SETTLED):
            found.append((kind, start, end, score))
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


@F.pandas_udf(SPANS_TYPE)
def _spans(texts: pd.Series) -> pd.Series:
    names = ("kind", "start", "end", "score")
    return texts.map(lambda text: [dict(zip(names, span)) for span in find_spans(text)])


def with_personal_data(documents: DataFrame, column: str = "personal") -> DataFrame:
    """``documents`` with the personal data of their ``text`` in ``column``.

    Every row is kept, repeated ones too. NULL and empty texts have none; very
    long texts are searched whole, in time proportional to their length. A
    column that is already called ``column`` is replaced.
    """
    return with_python_workers(documents).withColumn(column, _spans(F.col("text").cast("string")))


def places(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
