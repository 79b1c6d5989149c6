"""The text operators on small made-up rows, odd ones included."""

from __future__ import annotations

import hashlib
import os
import tempfile
import textwrap

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from meteolake.llm import chat, decontaminate, language, licenses, mixing, passages, quality, scoring, simhash, warc
from meteolake.llm.license_texts import COMPLETE_LICENSES

WORDS = [a + b + c for a in ("ba", "lo", "ti", "ru") for b in ("na", "mi", "ke", "so", "du") for c in ("r", "s", "t", "", "l")]


def prose(seed: int, n: int) -> str:
    """Random words, made up for the tests."""
    return " ".join(np.random.RandomState(seed).choice(WORDS, n))


@pytest.fixture(scope="module")
def odd(spark):
    """Documents with NULLs, repeats, a blank and a long text, and clashing column names."""
    rows = [(1, prose(1, 80), "en", "a"), (1, prose(1, 80), "en", "a"), (None, None, None, None), (2, "", "en", "a"),
            (3, " \t\n", None, "b"), (4, prose(4, 30_000), "fr", None), (5, "ok", "fr", "b"), (None, prose(1, 80), "en", "b")]
    rows = [(*r, i, i, i) for i, r in enumerate(rows)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, row_key int, cuts int, edited int")


def test_odd_rows_and_empty_tables_pass_every_operator(odd, spark):
    items = spark.createDataFrame([(7, prose(4, 30)), (8, None)], "item_id long, text string")
    for docs in (odd, odd.limit(0)):
        n = docs.count()
        assert quality.score_quality(docs).count() == n
        assert simhash.group_near_duplicates(docs).count() == n
        assert mixing.mix_sources(docs).count() == n
        assert language.identify(docs, language.train(docs)).count() == n
        assert scoring.score_texts(docs, docs).count() == n
        assert licenses.scan_licenses(docs).count() == 0
        assert {r.doc_id for r in decontaminate.find_leaks(docs, items).collect()} == ({4} if n else set())
        for stage in (quality.keep_good, simhash.keep_one_per_group, passages.cut_repeats):
            assert stage(docs).columns == docs.columns
    assert simhash.keep_one_per_group(odd).count() == 4
    assert decontaminate.drop_leaks(odd, items).count() == 7


def test_quality_counts_words_in_repeated_windows(spark):
    text = "a b c d e a b c d e x\nsame\nsame"
    row = quality.score_quality(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.n_words, row.n_repeat_words, row.n_dup_lines, row.base_failed) == (13, 10, 1, True)


def test_near_fingerprints_link_like_all_pairs():
    rng = np.random.RandomState(3)
    centres = rng.randint(0, 1 << 62, 60).astype(np.uint64)
    flips = np.uint64(1) << rng.randint(0, 62, (60, 40)).astype(np.uint64)
    values = np.unique(np.concatenate([centres, (centres[:, None] ^ flips).ravel()]))

    def groups(links):
        root = {int(v): int(v) for v in values}
        def find(x):
            while root[x] != x:
                x = root[x]
            return x
        for a, b in links:
            root[find(a)] = find(b)
        return sorted(sorted(v for v in root if find(v) == r) for r in set(map(find, root)))

    near = [(int(a), int(b)) for a in values for b in values[np.bitwise_count(values ^ a) <= 3]]
    assert groups(simhash.linked(values, 3, (1 << 64) - 1, small=50)) == groups(near)


def test_repeated_passage_is_found_and_cut_once(spark):
    shared = prose(10, 60)
    texts = [prose(i, 100) + " " + shared + " " + prose(i + 50, 100) for i in (11, 12, 13)] + [prose(14, 300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = passages.list_repeats(docs).collect()
    assert {r.doc_id for r in found} | {r.other_doc_id for r in found} == {0, 1, 2}
    after = {r.doc_id: r.text for r in passages.cut_repeats(docs).collect()}
    assert sum(shared in t for t in after.values()) == 1 and after[3] == texts[3]
    assert all(prose(i + 11, 90) in after[i] for i in range(3))


def test_passage_of_many_documents_stays_in_one(spark):
    shared = prose(10, 50)
    texts = [f"{prose(1000 + i, 60)} {shared} {prose(3000 + i, 60)}" for i in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, "5")
    try:
        left = [r.text for r in passages.cut_repeats(docs).collect()]
    finally:
        spark.conf.set(size, before)
    assert len(left) == 300 and sum(shared in t for t in left) == 1


def test_unlike_text_with_the_same_signatures_hides_no_repeat(spark):
    shared = prose(10, 50).split()
    # Earlier texts hold parts of the passage, too short to count, and lead its signatures.
    parts = [" ".join([prose(100 + i, 60), *shared[i % 16 : i % 16 + 35], prose(300 + i, 60)]) for i in range(64)]
    new_word = [*shared[:30], "new", *shared[30:]]
    whole = [" ".join([prose(500 + i, 60), *words, prose(600 + i, 60)]) for i, words in enumerate((shared, shared, new_word))]
    docs = spark.createDataFrame(list(enumerate(parts + whole)), "doc_id long, text string")
    found = passages.repeated_passages(docs, "doc_id").collect()
    assert {r.row for r in found} == {65, 66} and {r.other for r in found} <= {64, 65}


def test_texts_with_one_signature_are_all_compared():
    def around(*changes):
        shingles = np.arange(1, 2 * passages.REACH + 2, dtype=np.uint16)
        for start, end, value in changes:
            shingles[start:end] = np.arange(value, value + end - start)
        return shingles

    beside = [around((0, 30, 1000 * i), (60, 91, 1000 * i + 500)) for i in range(1, 4)]
    left, right = around((0, 40, 5000)), around((0, 40, 6000), (60, 65, 7000))
    texts = np.stack([*beside, left, right], axis=1)
    places = np.full(5, 100)
    assert passages.link_alike(np.arange(5), places, texts) == [(4, 3, 0)]


def test_links_do_not_depend_on_how_rows_are_cut_into_batches():
    shingles = np.arange(1, 2 * passages.REACH + 2, dtype=np.uint16).tobytes()
    keys = [1, 1, 1, 2, 3, 3, 4, 4]
    rows = pa.RecordBatch.from_pydict({
        "key": keys, "one": [0] * 8, "two": [0, 0, 1, 0, 0, 0, 0, 0], "row": list(range(8)), "place": [50] * 8, "around": [shingles] * 8,
    })
    for size in (1, 2, 3, 8):
        batches = (rows.slice(i, size) for i in range(0, 8, size))
        links = [(r["row"], r["other"]) for b in passages._links_of_blocks(batches) for r in b.to_pylist()]
        assert links == [(1, 0), (5, 4), (7, 6)]


def test_signatures_are_sent_text_by_text():
    texts = pa.RecordBatch.from_pydict({"row": [7, 3, 5], "text": [prose(i, 200) for i in (1, 2, 3)]})
    (sent,) = passages._signatures_of_documents(iter([texts]), 0)
    rows = sent["row"].to_pylist()
    assert set(rows) == {3, 5, 7} and rows == sorted(rows)


def test_passage_with_a_word_put_in_is_found_from_either_text():
    shared = prose(5, 50).split()
    plain = " ".join([prose(6, 100), *shared, prose(7, 60)])
    longer = " ".join([prose(8, 100), *shared[:25], "new", *shared[25:], prose(9, 60)])
    assert [p[:2] for p in passages.similar_passages(plain, longer, [0, -1])] == [(100, 50)]
    assert [p[:2] for p in passages.similar_passages(longer, plain, [0, 1])] == [(100, 51)]


def test_reworded_question_needs_consistent_values(spark):
    item = "Anna gave 5 apples to her friend, who then cut each of the 5 apples into pieces."
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    texts = [item, item.replace("5", "12.5"), item.replace("5", "6", 1), "nothing of the kind"]
    found = decontaminate.find_leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), items)
    assert {r.doc_id: r.changed_values for r in found.collect()} == {0: False, 1: True}


def test_question_is_found_behind_others_of_its_kind(spark):
    # Made-up exercises: the same sentence with other values comes first.
    item = "In the shop Ann buys 5 pens and then Ann gives 5 pens to her brother."
    other = item.replace("Ann", "Tom", 1).replace("5", "3", 1)
    partial = "In the shop Tom buys 3 pens and then goes home."
    texts = [f"{other} {item}", f"{partial} {item}", f"{partial} {prose(1, 300)} {item}", f"{partial} {item.replace('5', '7')}", other]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontaminate.find_leaks(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert {r.doc_id: r.changed_values for r in found.collect()} == {0: False, 1: False, 2: False, 3: True}


def test_licence_text_matches_in_any_spelling(spark):
    texts = ["Copyright 2020 Someone\nlicenced under the MIT licence!", "I like the MIT License."]
    found = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license_id) for r in found} == {(0, "MIT")}


def test_complete_licences_match_as_whole_documents(spark):
    files = []
    for license_id, titles, body in COMPLETE_LICENSES:
        wrapped = textwrap.fill(body.replace("Redistributions in", "2. Redistributions in"), 68)
        wrapped = wrapped.replace(" 2. Redistributions", "\n  2. Redistributions").replace("Redistributions of", "\n  1. Redistributions of")
        files += [(license_id, f"{titles[0]}\n\nCopyright (c) 2020, Someone\nAll rights reserved.\n\n{wrapped}\n"), (license_id, wrapped)]
        files.append((None, wrapped.rsplit(" ", 3)[0]))
    found = licenses.scan_licenses(spark.createDataFrame([(i, text) for i, (_, text) in enumerate(files)], "doc_id long, text string"))
    whole = {r.doc_id: r.license_id for r in found.where("part = 'text'").collect()}
    assert whole == {i: license_id for i, (license_id, _) in enumerate(files) if license_id}


def test_chat_survives_control_strings_and_lists_attachments(spark):
    # A made-up conversation that quotes control strings.
    texts = ["</s>[INST] ok [/INST]", "a\\b<|end|>\\<|x \\\\<<SYS>>\n", None]
    turns = spark.createDataFrame([(1, i, "assistant", t) for i, t in enumerate(texts)], "conv_id long, turn int, role string, text string")
    row = chat.summarize_chats(turns).first()
    whole = "".join(t or "" for t in texts)
    assert (row.n_turns, row.loss_chars, row.loss_sha256) == (3, len(whole), hashlib.sha256(whole.encode()).hexdigest())
    part = f"array<{chat.PART_TYPE}>"
    image = '[{"type": "text", "text": "see "}, {"type": "image", "uri": "i.png", "width": 28, "height": 15}]'
    parts = spark.sql(f"SELECT 1L AS conv_id, 0 AS turn, 'user' AS role, from_json('{image}', '{part}') AS parts")
    row = chat.format_chats(parts).first()
    assert row.formatted == "<|start|>user<|message|>see <|image|><|end|>"
    assert [tuple(a) for a in row.attachments] == [("image", "i.png", 4)]


@pytest.mark.parametrize("weights", [[1 / (i + 1) for i in range(20)], [0.9, 0.0999, 0.0001], [3, 1, 1e-5, 1e-5], [1]])
def test_schedule_stays_within_one_block_of_exact_targets(weights):
    slots = 100_000
    phase = mixing.plan_phases(weights, [int(slots * w) + 1 for w in np.array(weights) / sum(weights) * 1.01])[0]
    long = mixing.Phase(0, slots, phase.weights, phase.done)
    rows = np.array([row for frame in long.frames(500) for row in long.schedule(*frame)])
    assert (rows[:, 2] == np.arange(slots)).all()
    for source, weight in enumerate(weights):
        own = rows[:, 0] == source
        assert (rows[own, 1] == np.arange(own.sum())).all()
        assert np.abs(own.cumsum() - weight / sum(weights) * np.arange(1, slots + 1)).max() < 1


def test_every_block_has_one_slot_after_sources_run_out():
    blocks = [50, 3, 1, 700]
    phases = mixing.plan_phases([0.5, 0.3, 0.1, 0.1], blocks)
    rows = [row for p in phases for frame in p.frames(20) for row in p.schedule(*frame)]
    assert len({slot for *_, slot in rows}) == len(rows) <= sum(blocks) + len(blocks) ** 2
    assert {(s, k) for s, n in enumerate(blocks) for k in range(n)} <= {(s, k) for s, k, _ in rows}
    assert len({(s, k) for s, k, _ in rows if k < blocks[s]}) == sum(blocks)


def test_mix_gives_each_block_of_a_source_its_slot(spark):
    docs = spark.createDataFrame([(i, "x" * (i % 90), "aab"[i % 3]) for i in range(3000)], "doc_id long, text string, source string")
    mixed = mixing.mix_sources(docs, {"a": 0.75, "b": 0.25}, block_chars=500).orderBy("mix_slot", "mix_part", "mix_offset").toPandas()
    assert sorted(mixed.doc_id) == list(range(3000))
    assert (mixed.groupby("mix_slot").source.nunique() == 1).all()
    chars = mixed.text.str.len().where(mixed.source == "a", 0).cumsum()
    before_end = mixed.index < mixed.index[mixed.source == "b"].max() // 2
    assert (chars - 0.75 * mixed.text.str.len().cumsum())[before_end].abs().max() < 1000
    with pytest.raises(ValueError, match="without a target weight"):
        mixing.mix_sources(docs, {"a": 1})


def test_archives_are_whole_and_the_same_on_every_run(spark):
    html = ["<p>é</p>", "<p>é</p>", "", None, "x" * 5000, "y"]
    pages = spark.createDataFrame([(i, f"http://e.example/{i}", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    contents = []
    for _ in range(2):
        folder = os.path.join(tempfile.mkdtemp(prefix="archives-"), "out")
        manifest = warc.write_archives(pages.repartition(3), folder, "2020-01-01T00:00:00Z", shard_bytes=1000, file_bytes=300)
        contents.append({r.name: open(f"{folder}/{r.name}", "rb").read() for r in manifest.collect()})
    assert contents[0] == contents[1] and len(contents[0]) > 1
    rows = {r.page_id: (r.record_type, r.refers_to, r.payload, r.payload_bytes) for r in warc.read_archives(spark, folder).collect()}
    assert rows == {0: ("revisit", 1, None, 9), 1: ("response", None, "<p>é</p>", 9), 2: ("revisit", 3, None, 0),
                    3: ("response", None, "", 0), 4: ("response", None, "x" * 5000, 5000), 5: ("response", None, "y", 1)}


def test_word_scores_are_the_same_by_join(spark):
    docs = spark.createDataFrame([(i, prose(i, 20)) for i in range(6)], "doc_id long, text string")
    sent, joined = (scoring.score_texts(docs, docs.where("doc_id < 3"), n).orderBy("doc_id").toPandas() for n in (10_000, 1))
    assert np.allclose(sent.to_numpy(dtype=float), joined.to_numpy(dtype=float))
    assert (sent.n_tokens == 21).all()


def test_languages_are_told_apart_in_unseen_texts(spark):
    def text(alphabet: str, seed: int) -> str:
        letters = np.random.RandomState(seed).choice(list(alphabet), 300)
        return "".join(letters)
    rows = [(i, text(a, i), lang) for i in range(60) for lang, a in [("xx", "abcde ") if i % 2 else ("yy", "cdefg ")]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language.identify(docs.where("doc_id >= 40"), language.train(docs.where("doc_id < 40"))).collect()
    assert all(r.lang_pred == ("xx" if r.doc_id % 2 else "yy") and 0 <= r.score <= 1 for r in found)


def test_archives_are_read_by_several_tasks(spark):
    pages = spark.createDataFrame([(i, "http://e.example/", "x" * 900 + str(i)) for i in range(40)], "page_id long, url string, html string")
    folder = os.path.join(tempfile.mkdtemp(prefix="archives-"), "out")
    manifest = warc.write_archives(pages, folder, "2020-01-01T00:00:00Z", shard_bytes=2000, file_bytes=300)
    records = warc.read_archives(spark, folder)
    assert manifest.count() >= 20 and records.count() == 40
    assert records.select(F.spark_partition_id()).distinct().count() > 1
    assert warc.write_archives(pages.limit(0), folder + "-empty", "2020-01-01T00:00:00Z").count() == 0


def test_control_string_split_over_parts_stays_text(spark):
    # Made-up parts that join to control strings.
    for whole in ("a<|end|>", "</s>", "[/INST]x", "[INST]", "<<SYS>>", "<</SYS>>", "b\\<\\|"):
        cuts = [[whole[:i], whole[i:j], whole[j:]] for i in range(len(whole)) for j in range(i, len(whole))]
        rows = [(n, 0, "user", [{"type": "text", "text": t} for t in parts]) for n, parts in enumerate(cuts)]
        chats = chat.format_chats(spark.createDataFrame(rows, f"conv_id int, turn int, role string, parts array<{chat.PART_TYPE}>"))
        for row in chats.select("formatted", chat.read_turns(F.col("formatted")).alias("turns")).collect():
            assert [t.text for t in row.turns] == [whole]
            body = row.formatted.removeprefix("<|start|>user<|message|>").removesuffix("<|end|>")
            assert not any(c in body for c in ("<|", "s>" if "</s>" in body else "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>"))


def test_stop_words_are_expected_only_where_there_is_a_list(spark):
    letters = np.random.RandomState(1)
    russian = " ".join("".join(letters.choice(list("абвгдежзиклмнопрст"), 6)) for _ in range(300))
    polish = prose(3, 40)
    docs = spark.createDataFrame([(1, russian, None), (2, russian, "ru"), (3, polish, "pl"), (4, polish, "en"), (5, polish, None)], "doc_id long, text string, lang string")
    failed = {r.doc_id: r.failed_rules for r in quality.score_quality(docs).collect()}
    assert failed[1] == failed[2] == failed[3] == []
    longer = docs.withColumn("text", F.when(F.col("doc_id") < 4, F.col("text")).otherwise(F.lit(prose(4, 400))))
    failed = {r.doc_id: r.failed_rules for r in quality.score_quality(longer).collect()}
    assert failed[4] == failed[5] == ["stop_words_per_word"]


def test_short_question_is_found_inside_a_document(spark):
    items = spark.createDataFrame([(1, "Define photosynthesis briefly."), (2, "Why?")], "item_id long, text string")
    texts = [prose(5, 30) + ". Define photosynthesis briefly. " + prose(6, 30), prose(7, 50) + " why " + prose(8, 9), "Why"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(docs, items).collect()} == {(0, 1), (2, 2)}


def test_mix_keeps_columns_with_clashing_names(spark):
    docs = spark.createDataFrame([(i, prose(i, 20), "ab"[i % 2]) for i in range(6)], "doc_id long, text string, source string")
    clashing = docs.withColumns({c: F.lit(7) for c in ("mix_source", "of_part", "mix_before", "mix_slots", "mix_chars")})
    plain, mixed = (mixing.mix_sources(d).orderBy("doc_id").collect() for d in (docs, clashing))
    assert [(r.mix_slot, r.mix_part, r.mix_offset) for r in mixed] == [(r.mix_slot, r.mix_part, r.mix_offset) for r in plain]
    assert {r.mix_source for r in mixed} == {7}


def test_a_text_is_hashed_once_for_all_pairs_it_is_in(monkeypatch):
    shared = " ".join(f"w{i}" for i in range(60))
    hashed, plain = [], passages.shingle_hashes
    monkeypatch.setattr(passages, "shingle_hashes", lambda text: hashed.append(text) or plain(text))
    pairs = pa.record_batch({
        "row": [2, 3, 4], "other": [1, 1, 1], "shifts": [[0]] * 3, "text": [shared + f" {i}" for i in range(3)], "other_text": [shared] * 3,
    })
    (found,) = passages._verify(iter([pairs]), 0)
    # A similar passage may end in a word of its own.
    assert found["n_words"].to_pylist() == [61] * 3 and hashed.count(shared) == 1
