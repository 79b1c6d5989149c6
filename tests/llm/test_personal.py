"""Personal data: finds compared with the plain patterns. All personal data here is made up."""

from __future__ import annotations

import hashlib
import re

import numpy as np

from meteolake.llm import jobs, personal

# The four settled kinds, each as one plain pattern.
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _holds(kind: str, match: str) -> bool:
    digits = [int(c) for c in match if c.isdigit()]
    if kind == "ip":
        return all(int(part) <= 255 for part in match.split("."))
    if kind == "card":
        total = sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits)))
        return 12 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def test_settled_kinds_equal_plain_patterns():
    rng = np.random.RandomState(5)
    pieces = ["a", "b.c", "@", "@x.y", ".", "-", "_", "1", "12", "255", "300", "007", "+1", " ", "(", "4111 1111 1111 1111", "+49 30 123456", "é", "%"]
    for _ in range(4000):
        text = "".join(rng.choice(pieces, rng.randint(1, 25)))
        expected = [(k, *m.span()) for k, p in PLAIN.items() for m in re.finditer(p, text) if _holds(k, m.group())]
        expected.sort(key=lambda s: (s[1], list(PLAIN).index(s[0])))
        assert [s[:3] for s in personal.find_spans(text) if s[0] in PLAIN] == expected, text


def test_checksum_and_context_decide_the_other_kinds():
    def kinds(text):
        return [s[0] for s in personal.find_spans(text)]

    assert kinds("to GB82 WEST 1234 5698 7654 32 today") == ["iban"]
    assert kinds("to GB83 WEST 1234 5698 7654 32 today") == []
    assert kinds("please call (212) 555-0143 soon") == ["national_phone"]
    assert kinds("part (212) 555-0143 is out") == []
    assert kinds("social security number 078-05-1120") == ["ssn"]
    assert kinds("row 078-05-1120") == []


def test_odd_rows_keep_their_places(spark):
    long = "x" * 300_000 + " 1" * 10 + "." + "9" * 300_000 + " é a@b.cd"
    rows = [(1, None, 1), (1, None, 1), (2, "", 2), (None, "é me@here.org", 3), (3, long, 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, personal int")
    found = personal.with_personal_data(docs, "found").orderBy("personal").collect()
    assert [len(r.found) for r in found] == [0, 0, 0, 1, 1]
    assert tuple(found[3].found[0]) == ("email", 2, 13, 1.0)
    assert long[found[4].found[0].start :] == "a@b.cd"
    assert personal.with_personal_data(docs.limit(0)).count() == 0


def test_job_counts_kinds_and_digests_places(spark, tmp_path):
    texts = {1: "a@b.cd and 1.2.3.4, +49 30 1234567; GB82 WEST 1234 5698 7654 32", 2: "none", 3: None}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    first, *others = map(tuple, jobs.find_personal_data(spark, str(tmp_path)).orderBy("doc_id").collect())
    base = "email:0:6,ip:11:18,phone:20:34"
    assert first == (1, 1, 1, 0, 1, hashlib.sha256(base.encode()).hexdigest(), base + ",iban:36:63")
    assert others == [(i, 0, 0, 0, 0, hashlib.sha256(b"").hexdigest(), "") for i in (2, 3)]
