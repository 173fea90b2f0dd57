import random
import re

import pytest
from pyspark import Broadcast

from tallywake.llm import decontamination
from tallywake.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_contamination,
    with_benchmark_leaks,
)
from tallywake.llm.tables import BENCHMARK
from tests.llm.texts import (
    create_documents_df,
    edit_distance,
    make_edge_case_texts,
    generate_text,
    add_dirty_data,
)
from tests.support import assert_rows_equal, create_df, collect_tuples


def normal(text):
    return re.sub(r"[\W_]+", " ", text.lower())


def add_typos(rng, text, n_edits):
    for _ in range(n_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "z", "z" + text[pos]]) + text[pos + 1 :]
    return text


def create_benchmark_df(spark, texts):
    return create_df(spark, BENCHMARK.schema, list(enumerate(texts)))


@pytest.mark.parametrize("small_steps", [False, True])
def test_leak_detection_matches_brute_force(spark, monkeypatch, small_steps):
    if small_steps:
        monkeypatch.setattr(decontamination, "_HITS_AT_ONCE", 16)
        monkeypatch.setattr(decontamination, "_BANDS_AT_ONCE", 2)
    rng = random.Random(1)
    items = [
        normal(generate_text(rng, 40))[:length].strip()
        for length in (25, 40, 64, 81, 100, 100)
    ]
    texts = [
        generate_text(rng, rng.randint(0, 6))
        + add_typos(rng, rng.choice(items), rng.randint(0, 14))
        for _ in range(120)
    ]
    # Placing all edits at one position maximizes the alignment's distance from the diagonal.
    texts += [items[4][:50] + "z" * 9 + items[4][50:], items[4][:40] + items[4][49:]]
    texts += [items[5][:50], items[5][50:]]
    distances = (
        (doc_id, item_id, edit_distance(item, normal(text), anywhere_in_b=True))
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
    )
    expected = [row for row in distances if row[2] <= len(items[row[1]]) // 10]
    assert 30 < len(expected) < 100

    options = MatchConfig(passage_chars=100, edit_share=0.1), 2 if small_steps else 100
    docs = create_documents_df(spark, texts)
    leaks_df = with_benchmark_leaks(
        docs, "leaks", create_benchmark_df(spark, items), *options
    )
    assert_rows_equal(
        leaks_df.selectExpr("doc_id", "inline(leaks)").drop("start", "end"), expected
    )


def test_large_benchmark_is_broadcast_one_block_at_a_time(spark, monkeypatch):
    rng = random.Random(5)
    items = [generate_text(rng, 25) for _ in range(3)]
    texts = [
        " ".join(items),
        f"{generate_text(rng, 30)} {items[1]}",
        generate_text(rng, 30),
        *make_edge_case_texts(),
    ]
    docs = add_dirty_data(create_documents_df(spark, texts))
    items = create_benchmark_df(spark, items)
    report = collect_tuples(find_contamination(docs, items))
    clean_rows = collect_tuples(drop_contaminated(docs, items))
    assert len(report) - len(clean_rows) == 5

    calls = []
    broadcast = decontamination._shared
    destroy = Broadcast.destroy
    monkeypatch.setattr(
        decontamination, "_shared", lambda *a: calls.append("share") or broadcast(*a)
    )
    monkeypatch.setattr(
        Broadcast, "destroy", lambda block: calls.append("free") or destroy(block)
    )
    assert_rows_equal(find_contamination(docs, items, block_passages=5), report)
    assert_rows_equal(drop_contaminated(docs, items, block_passages=5), clean_rows)
    assert len(calls) >= 8 and calls == ["share", "free"] * (len(calls) // 2)


def test_ignores_case_and_punctuation_and_reports_code_point_offsets(spark):
    item = "Which made-up river is the longest of all"
    leak = "WHICH made up river -- is the\nlongest, of all"
    long_text = make_edge_case_texts()[-1]
    docs = create_documents_df(
        spark, [f"😀 é!! {leak}? End", f"{long_text} {item}", "Which river"]
    )
    assert_rows_equal(
        find_contamination(docs, create_benchmark_df(spark, [item, item])),
        [
            (0, True, 2, "0,1", 0, 6, 6 + len(leak)),
            (1, True, 2, "0,1", 0, len(long_text) + 1, len(long_text) + 1 + len(item)),
            (2, False, 0, "", None, None, None),
        ],
    )


def test_drops_any_long_excerpt_of_a_long_item(spark):
    item = normal(generate_text(random.Random(2), 300))
    docs = create_documents_df(
        spark, [item[pos : pos + 96] for pos in range(0, len(item) - 97, 7)]
    )
    exact_match = MatchConfig(edit_share=0)
    assert drop_contaminated(
        docs, create_benchmark_df(spark, [item]), matching=exact_match
    ).isEmpty()


@pytest.mark.parametrize("n_words", [60, 800])
def test_detects_exact_match_at_every_offset(spark, n_words):
    item = normal(generate_text(random.Random(6), n_words)).strip()
    texts = [item[pos : pos + 64] for pos in range(len(item) - 63)]
    report_df = find_contamination(
        create_documents_df(spark, texts), create_benchmark_df(spark, [item])
    )
    assert_rows_equal(
        report_df, [(doc_id, True, 1, "0", 0, 0, 64) for doc_id in range(len(texts))]
    )


@pytest.mark.parametrize("small_steps", [False, True])
def test_fuzzy_matching_agrees_with_brute_force_at_every_offset(
    spark, monkeypatch, small_steps
):
    if small_steps:
        monkeypatch.setattr(decontamination, "_HITS_AT_ONCE", 16)
        monkeypatch.setattr(decontamination, "_SECTION_PASSAGES", 20)
    rng = random.Random(7)
    item = normal(generate_text(rng, 40))[:110].strip()
    passages = [item[pos : pos + 64] for pos in range(len(item) - 63)]
    # Synthetic excerpts with injected typos.
    texts = [
        f"xx{add_typos(rng, passage, rng.randint(3, 8))}xx" for passage in passages
    ]
    texts += [
        item[9:40] + "z" * 5 + item[40:73],
        item[9:40] + item[45:73],
        item[9:68],
        item[9:67],
    ]
    min_edits = [
        min(
            edit_distance(passage, normal(text), anywhere_in_b=True)
            for passage in passages
        )
        for text in texts
    ]
    assert {4, 5, 6} <= set(min_edits)
    report_df = find_contamination(
        create_documents_df(spark, texts), create_benchmark_df(spark, [item])
    )
    expected = [
        (doc_id, edits if edits <= 5 else None)
        for doc_id, edits in enumerate(min_edits)
    ]
    assert_rows_equal(report_df["doc_id", "fewest_edits"], expected)


def test_edge_case_documents_and_items_produce_no_false_positives(spark):
    docs = add_dirty_data(create_documents_df(spark, make_edge_case_texts()))
    for items in ([], [None, "", "x", "?!", generate_text(random.Random(3), 40)]):
        assert_rows_equal(
            drop_contaminated(docs, create_benchmark_df(spark, items)),
            collect_tuples(docs),
        )


def test_handles_null_item_id_and_empty_corpus(spark):
    text = generate_text(random.Random(4), 20)
    items = create_df(spark, BENCHMARK.schema, [(None, text)] * 2)
    assert_rows_equal(
        find_contamination(create_documents_df(spark, [text]), items)[["n_items"]],
        [(1,)],
    )
    assert_rows_equal(find_contamination(create_documents_df(spark, []), items), [])
