"""Deduplication against brute-force versions on made-up rows."""

from __future__ import annotations

import re
import tracemalloc

import numpy as np
import pyarrow as pa
from corpus_pipeline import COLUMNS, drop_repeated_passages, keep_one_of_each_group, mix_to_weights
from brandflow.llm import near_dedup, suffix_dedup
from brandflow.llm.near_dedup import near_duplicate_groups
from brandflow.llm.substring_dedup import LAST, dealt_to_parts, remove_repeated_passages
from brandflow.llm.suffix_dedup import remove_earlier_strings

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_all_pairs(documents, odd_texts):
    sets = [shingles(text) for text in odd_texts]
    group = list(range(len(sets)))
    for i in range(len(sets)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if x == high else x for x in group]
    found = {row.doc_id: row for row in near_duplicate_groups(documents(odd_texts)).collect()}
    assert {i: (row.n_shingles, row.component_id, row.kept) for i, row in found.items()} == {
        i: (len(sets[i]), group[i], group[i] == i) for i in range(len(sets))
    }


def test_comparisons_do_not_shuffle_all_shingle_sets(documents, monkeypatch):
    shuffles, compared = [], near_dedup._compared

    def watched(pairs, sets, percent):
        joined = pairs.withColumnRenamed("member", "node").hint("merge").join(sets, "node")
        plan = joined._jdf.queryExecution().executedPlan().toString().split("InMemoryRelation")[0]
        shuffles.append(plan.count("Exchange hashpartitioning(node"))
        return compared(pairs, sets, percent)

    monkeypatch.setattr(near_dedup, "_compared", watched)
    # Made-up texts that differ in their last word.
    texts = [" ".join([*(f"word{i}" for i in range(60)), f"end{k}"]) for k in range(4)]
    assert {row.component_id for row in near_duplicate_groups(documents(texts)).collect()} == {0}
    # Only the pairs are dealt.
    assert shuffles and set(shuffles) == {1}


def test_signatures_take_little_memory():
    """Each worker process keeps what its largest block of texts took."""
    texts = [" ".join(str(i * j) for j in range(400)) for i in range(2000)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(2000)), pa.array(texts)], ["doc_id", "text"])
    tracemalloc.start()
    try:
        rows = sum(found.num_rows for found in near_dedup._signatures([batch]))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert rows == 2000
    assert peak < 24 << 20


def test_near_duplicates_within_a_family_of_similar_pages(documents):
    # 200 made-up pages from one template, 83 % alike; only the last two are more alike, 86 %.
    template = " ".join(f"t{i}" for i in range(200))
    pages = [f"{template} " + " ".join(f"p{i}-{at}" for at in range(20)) for i in range(199)]
    pages.append(" ".join(pages[-1].split()[:-16] + [f"q{at}" for at in range(16)]))
    rows = near_duplicate_groups(documents(pages)).collect()
    assert {row.doc_id: row.component_id for row in rows} == {**{i: i for i in range(199)}, 199: 198}


def test_passages_match_brute_force(documents, odd_texts):
    seen, expected = set(), {}
    for i, text in enumerate(odd_texts):
        words = WORD.findall(text or "")
        gone = set()
        for at in range(len(words) - 19):
            window = tuple(words[at : at + 20])
            if window in seen:
                gone |= set(range(at, at + 20))
            seen.add(window)
        expected[i] = (len(words), len(gone), " ".join(w for at, w in enumerate(words) if at not in gone))
    rows = remove_repeated_passages(documents(odd_texts), carry=["source"]).collect()
    assert {row.doc_id: (row.n_words, row.n_removed, row.text) for row in rows} == expected


def test_stages_keep_line_breaks_and_indentation(spark):
    passage = "\n".join(f"  copied{i}" for i in range(25))
    code = "def f(x):\n\tif x:\n\t\treturn  1\n\n" * 3
    texts = [code, passage, f"before\n\n{passage}\n\n\tafter  it", None, " \n"]
    rows = [(i, text, "en", "a", len(text or "")) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    cleaned = drop_repeated_passages(spark, docs, "")
    assert cleaned.columns == COLUMNS
    assert {row.doc_id: row.text for row in cleaned.collect()} == {**dict(enumerate(texts)), 2: "before\n\n  \n\n\tafter  it"}

    whole = {i: "\n\t".join(f"w{i}-{at}" for at in range(40 + i)) + "\n" for i in range(300)}
    rows = [(i, text, "en", "abc"[i % 3 if i < 90 else 0], len(text)) for i, text in whole.items()]
    mixed = mix_to_weights(spark, spark.createDataFrame(rows, docs.schema), "").collect()
    assert any(row.text != whole[row.doc_id] for row in mixed)
    assert all(row.text and whole[row.doc_id].startswith(row.text) for row in mixed)


def test_stages_keep_different_texts_that_share_an_id(spark):
    texts = {name: " ".join(f"{name}{i}" for i in range(60 + at)) for at, name in enumerate("abcde")}
    # Made-up rows: ids 1 and 2 have two texts each, one row comes twice, 3 is a near copy of 1's first text.
    held = [(1, "a"), (1, "b"), (1, "b"), (2, "c"), (2, "d"), (3, "a"), (None, "e"), (None, "e")]
    rows = [(i, texts[name] + (" more" if i == 3 else ""), "en", "s", 0) for i, name in held]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    kept = keep_one_of_each_group(spark, docs, "")
    found = sorted((row.doc_id or 0, row.text[0]) for row in kept.collect())
    assert kept.columns == COLUMNS and found == [(0, "e"), (0, "e"), (1, "a"), (1, "b"), (2, "c"), (2, "d")]
    mixed = mix_to_weights(spark, kept, "").collect()
    assert all(sum(row.text == text for row in mixed) <= 2 for text in texts.values())
    assert sum(row.doc_id is None for row in mixed) == 2


def test_byte_strings_match_brute_force(documents, odd_texts):
    seen, expected = set(), {}
    for i, text in enumerate(odd_texts):
        data = (text or "").encode()
        strings = [data[at : at + 50] for at in range(len(data) - 49)]
        gone = bytearray(len(data))
        for at, string in enumerate(strings):
            if string in seen:
                gone[at : at + 50] = b"\1" * 50
        seen.update(strings)
        spans = len(re.findall(b"\1+", bytes(gone)))
        expected[i] = (len(data), sum(gone), spans, bytes(x for x, g in zip(data, gone) if not g))
    rows = remove_earlier_strings(documents(odd_texts)).collect()
    assert {row.doc_id: (row.n_bytes, row.n_removed, row.n_spans, bytes(row.kept)) for row in rows} == expected


def test_a_passage_in_many_surroundings_is_split_over_tasks(documents, odd_texts, monkeypatch):
    compared = []
    by_string = suffix_dedup._matches_by_string
    monkeypatch.setattr(suffix_dedup, "_matches_by_string", lambda texts: compared.append(texts.count()) or by_string(texts))
    passage = " ".join(f"shared{i}" for i in range(12))
    texts = [f"{i * 7919} {passage} {i * 104729}" for i in range(60)] + odd_texts
    whole = sorted(remove_earlier_strings(documents(texts)).collect(), key=lambda row: row.doc_id)
    assert not compared
    monkeypatch.setattr(suffix_dedup, "GROUP_RUNS", 20)
    assert sorted(remove_earlier_strings(documents(texts)).collect(), key=lambda row: row.doc_id) == whole
    assert compared and compared[0] > 60


def test_empty_tables_and_missing_ids(documents, spark):
    empty = documents([])
    for operator in (near_duplicate_groups, remove_repeated_passages, remove_earlier_strings):
        assert operator(empty).count() == 0
    text = " ".join(f"w{i}" for i in range(60))
    rows = spark.createDataFrame([(None, text), (1, text), (1, text), (None, None)], "doc_id long, text string")
    groups = near_duplicate_groups(rows).collect()
    assert sorted((row.doc_id or 0, row.component_id or 0, row.kept) for row in groups) == [
        (0, 0, True), (0, 0, True), (1, 1, True), (1, 1, True),
    ]
    passages = remove_repeated_passages(rows).collect()
    assert sorted((row.doc_id or 0, row.n_words, row.n_removed) for row in passages) == [(0, 0, 0), (0, 60, 60), (1, 60, 0), (1, 60, 0)]
    strings = remove_earlier_strings(rows).collect()
    assert sorted((row.doc_id or 0, row.n_removed) for row in strings) == [(0, 0), (0, len(text)), (1, 0), (1, 0)]


def test_rows_without_id_get_only_what_their_own_text_has(spark):
    found = spark.createDataFrame([(i, LAST if i else 7) for i in range(50)], "window long, key long")
    holders = spark.createDataFrame([(i, 1000 + i % 25) for i in range(50)], "window long, part long")
    dealt = dealt_to_parts(found, "window", holders).select("key", "part", "window").collect()
    assert sorted(map(tuple, dealt)) == sorted([(7, 0, 0), *((LAST, 1000 + i % 25, i) for i in range(1, 50))])

    passage = lambda name: " ".join(f"{name}{i}" for i in range(30))
    a, b, c, d = map(passage, "abcd")
    rows = [(None, f"{a} {b} {c}"), (None, f"{b} {d} {b}"), (3, a), (4, f"{d} x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    texts = sorted(row.text for row in remove_repeated_passages(docs).collect())
    assert texts == sorted([f"{b} {c}", b, a, f"{d} x"])
    kept = sorted(bytes(row.kept).decode() for row in remove_earlier_strings(docs).collect())
    assert kept == sorted([f" {b} {c}", f"{b} {b}", a, f"{d} x"])


def test_suffix_ranks_take_three_sorts_and_match_brute_force(monkeypatch):
    rng = np.random.default_rng(4)
    # Made-up texts of two letters that share many strings of 50 bytes.
    stock = rng.integers(97, 99, 400).astype(np.uint8).tobytes() + b"a" * 80
    texts = [stock[i : i + n] for i, n in zip(rng.integers(0, 400, 120), rng.integers(50, 76, 120))]
    places = rng.integers(0, 60, len(texts))
    first = {}
    for text, place in zip(texts, places):
        for i in range(len(text) - 49):
            first[text[i : i + 50]] = min(place, first.get(text[i : i + 50], place))
    expected = [sum(1 << i for i in range(len(x) - 49) if first[x[i : i + 50]] < place) for x, place in zip(texts, places)]
    sorts, unique = [], np.unique
    monkeypatch.setattr(np, "unique", lambda *a, **b: sorts.append(len(a[0])) or unique(*a, **b))
    assert suffix_dedup._earlier_matches(texts, places).tolist() == expected
    assert len(sorts) <= 3 and any(expected)
