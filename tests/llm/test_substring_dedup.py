import random
import re

import pytest

from tallywake.llm.substring_dedup import remove_repeated_substrings
from tests.llm.texts import (
    create_documents_df,
    make_edge_case_texts,
    generate_text,
    add_dirty_data,
)
from tests.support import assert_rows_equal, get_physical_plan, collect_tuples


def brute_force_dedup(texts, min_bytes):
    seen = set()
    for doc_id, text in enumerate(texts):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_bytes + 1):
            if data[start : start + min_bytes] in seen:
                removal_mask[start : start + min_bytes] = b"\1" * min_bytes
            seen.add(data[start : start + min_bytes])
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"\1+", removal_mask)
        ]
        yield doc_id, len(data), spans, bytes(
            b for b, is_removed in zip(data, removal_mask) if not is_removed
        )


def generate_overlapping_texts(rng, n_docs):
    """Concatenate random slices of one source text to produce duplicates of varying length and offset."""
    source_text = generate_text(rng, 600)
    starts_per_doc = (
        rng.sample(range(len(source_text)), rng.randint(1, 5)) for _ in range(n_docs)
    )
    return [
        "".join(source_text[start : start + rng.randint(5, 260)] for start in starts)
        for starts in starts_per_doc
    ]


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"slice_bytes": 40_000},
        {"slice_bytes": 40_000, "hot_trigger": 3},
        {"slice_bytes": 60_000, "min_bytes": 16},
        {"slice_bytes": 60_000, "min_bytes": 201, "hot_trigger": 5},
    ],
    ids=str,
)
def test_dedup_matches_brute_force(spark, options):
    rng = random.Random(1)
    low_entropy_texts = ["".join(rng.choices("ab", [30, 1], k=500)) for _ in range(20)]
    texts = (
        generate_overlapping_texts(rng, 150)
        + make_edge_case_texts()
        + low_entropy_texts
        + ["\0" * 300, "a" * 999]
    )
    texts += [generate_text(rng, 60)] * 80
    rng.shuffle(texts)
    result = remove_repeated_substrings(create_documents_df(spark, texts), **options)
    assert_rows_equal(result, brute_force_dedup(texts, options.get("min_bytes", 100)))


def test_duplicates_require_100_bytes_and_do_not_span_document_boundaries(spark):
    text = generate_text(random.Random(2), 100).encode("ascii", "ignore").decode()
    texts = [
        text,
        text[:99],
        text[99:150],
        text[7:107],
        text[7:107],
        "!" + text[:100] + text[:100],
    ]
    result = dict(
        collect_tuples(
            remove_repeated_substrings(create_documents_df(spark, texts))[
                "doc_id", "kept"
            ]
        )
    )
    assert [result[n].decode() for n in range(6)] == [*texts[:3], "", "", "!"]


def test_long_single_character_run_collapses_to_one_byte(spark):
    result = remove_repeated_substrings(create_documents_df(spark, ["a" * 1_200_000]))
    assert_rows_equal(result, [(0, 1_200_000, [{"start": 1, "end": 1_200_000}], b"a")])


def test_duplicate_rows_and_null_ids_are_ignored(spark):
    texts = generate_overlapping_texts(random.Random(3), 20)
    docs = add_dirty_data(create_documents_df(spark, texts))
    assert_rows_equal(remove_repeated_substrings(docs), brute_force_dedup(texts, 100))


@pytest.mark.parametrize("texts", [[], [None], ["", "short"]], ids=str)
def test_empty_null_and_short_input(spark, texts):
    assert_rows_equal(
        remove_repeated_substrings(create_documents_df(spark, texts)),
        brute_force_dedup(texts, 100),
    )


def test_texts_are_shuffled_once(spark, tmp_path):
    create_documents_df(
        spark, generate_overlapping_texts(random.Random(4), 50)
    ).write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    result = remove_repeated_substrings(docs, slice_bytes=5000)
    result.collect()
    assert (
        get_physical_plan(result).split("== Initial Plan ==")[0].count("FileScan") == 1
    )
