import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tallywake.llm import groups, jaccard_join
from tallywake.llm.components import connected_components
from tallywake.llm.jaccard_join import (
    JaccardJoinConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
    similarity_join,
)
from tallywake.llm.shingles import ShingleSets
from tests.llm.texts import (
    ascii_lower,
    create_documents_df,
    make_edge_case_texts,
    split_words,
    add_dirty_data,
    words,
)
from tests.support import assert_rows_equal, create_df


def find_connected_components(nodes, edges):
    members = {node: {node} for node in nodes}
    for a, b in edges:
        if members[a] is not members[b]:
            members |= dict.fromkeys(merged := members[a] | members[b], merged)
    return {node: min(members[node]) for node in nodes}


def compute_shingles_and_edges(texts, threshold=Fraction(4, 5), k=5):
    tokenized = [split_words(ascii_lower(text)) for text in texts]
    shingle_sets = [
        {tuple(w[i : i + k]) for i in range(max(len(w) - k + 1, bool(w)))}
        for w in tokenized
    ]
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j) for (i, a), (j, b) in pairs if a and len(a & b) >= threshold * len(a | b)
    ]
    return shingle_sets, edges


def brute_force_clusters(texts, *args, **kwargs):
    shingle_sets, edges = compute_shingles_and_edges(texts, *args, **kwargs)
    component_ids = find_connected_components(range(len(shingle_sets)), edges)
    return [
        (n, len(shingles), component_ids[n]) for n, shingles in enumerate(shingle_sets)
    ]


def apply_word_edits(rng, original, n_edits):
    edited = list(original)
    for position in rng.sample(range(len(edited)), n_edits):
        edited[position] = rng.choice(["x", "y"])
    return " ".join(edited)


def test_clusters_match_brute_force(spark):
    rng = random.Random(1)
    originals = [words(rng, rng.randint(20, 200)) for _ in range(12)]
    texts = [
        apply_word_edits(rng, rng.choice(originals), rng.randint(0, 4))
        for _ in range(200)
    ]
    texts += make_edge_case_texts() * 2 + [
        "A b",
        "a\tB",
        "b a",
        "É b",
        "é b",
        "a b c d e",
        "a b c d",
    ]
    base_words = words(rng, 30)
    texts += [" ".join(base_words[:n]) for n in (8, 9, 11, 24, 29)]
    rng.shuffle(texts)
    result = cluster_near_duplicates(
        add_dirty_data(create_documents_df(spark, texts)),
        JaccardJoinConfig(slice_bytes=100_000),
    )
    assert_rows_equal(result, brute_force_clusters(texts))


def test_oversized_regions_are_split_and_tiled(spark, monkeypatch):
    used_steps = set()

    def make_spy(name, step):
        def wrapper(members, *args):
            used_steps.update([name] * (not members.isEmpty()))
            return step(members, *args)

        return wrapper

    for name in ("_cells", "_tiles"):
        monkeypatch.setattr(
            jaccard_join, name, make_spy(name, getattr(jaccard_join, name))
        )
    rng = random.Random(2)
    # Sliding windows over a cyclic word list form one neighbourhood with varied distances and several components.
    cyclic_words = [f"w{n}" for n in range(300)] * 2
    texts = [
        " ".join(cyclic_words[start : start + 60])
        for start in rng.sample(range(300), 110)
    ]
    config = JaccardJoinConfig(shingle_words=1, task_load=70_000)
    expected = brute_force_clusters(texts, k=1)
    assert len({component for *_, component in expected}) > 2
    single_component_exprs = ("doc_id", "0L AS component_id")
    monkeypatch.setattr(
        ShingleSets,
        "neighbourhoods",
        lambda s: s.distinct.selectExpr(*single_component_exprs),
    )
    assert_rows_equal(
        cluster_near_duplicates(create_documents_df(spark, texts), config), expected
    )
    assert used_steps == {"_cells", "_tiles"}

    edges, members = similarity_join(
        create_documents_df(spark, [*texts, texts[5], None]), config
    )
    assert_rows_equal(
        edges["other_id", "doc_id"], compute_shingles_and_edges(texts, k=1)[1]
    )
    assert_rows_equal(
        members, [*((n, 60, n) for n in range(110)), (110, 60, 5), (111, 0, 111)]
    )


def test_tiling_finds_all_similar_pairs_in_templated_texts(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "_WORTHWHILE", 0)
    rng = random.Random(5)
    template = [f"w{n}" for n in range(40)]
    texts = [" ".join(rng.sample(template, 31)) for _ in range(150)]
    config = JaccardJoinConfig(shingle_words=1, task_load=8_000)
    expected = brute_force_clusters(texts, k=1)
    assert 30 < len({component for *_, component in expected}) < 140
    assert_rows_equal(
        cluster_near_duplicates(create_documents_df(spark, texts), config), expected
    )
    edges, _ = similarity_join(create_documents_df(spark, texts), config)
    assert_rows_equal(
        edges["other_id", "doc_id"], compute_shingles_and_edges(texts, k=1)[1]
    )


@pytest.mark.parametrize(("n_shingles", "as_bitmaps"), [(150, True), (3_000, False)])
def test_partition_join_finds_all_edges_with_bitmaps_or_lists(n_shingles, as_bitmaps):
    rng = random.Random(6)
    shingle_sets = [
        set(range(start, start + rng.randint(9, 12)))
        for start in rng.choices(range(n_shingles), k=300)
    ]
    table = pa.table(
        {
            "shared": list(map(list, shingle_sets)),
            "n_shingles": list(map(len, shingle_sets)),
        }
    )
    partition = jaccard_join._JoinPartition(table, Fraction(4, 5), every_link=True)
    assert (partition._bitmaps is not None) == as_bitmaps
    partition.join(np.arange(len(shingle_sets)))
    expected = [
        [j for j, b in enumerate(shingle_sets[:i]) if 5 * len(a & b) >= 4 * len(a | b)]
        for i, a in enumerate(shingle_sets)
    ]
    assert (
        any(expected)
        and [partition.partners(n).tolist() for n in range(len(shingle_sets))]
        == expected
    )


def test_small_vocabulary_with_custom_threshold(spark):
    rng = random.Random(3)
    letters = "abcdefghijklmnopqrst"
    texts = [" ".join(rng.choices(letters, k=rng.randint(1, 14))) for _ in range(150)]
    result = cluster_near_duplicates(
        create_documents_df(spark, texts), JaccardJoinConfig(0.6, 1, task_load=200_000)
    )
    assert_rows_equal(result, brute_force_clusters(texts, Fraction(3, 5), 1))


def test_dedup_keeps_first_document_per_cluster_and_preserves_columns(spark):
    docs = add_dirty_data(create_documents_df(spark, ["a b", "c", "A  b", None, None]))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_rows_equal(
        deduplicated["doc_id", "component_id"], [(n, "other") for n in (0, 1, 3, 4)]
    )


def test_empty_input(spark):
    assert_rows_equal(cluster_near_duplicates(create_documents_df(spark, [])), [])


def test_connected_components_of_path_and_star_graphs_across_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(groups, "MAX_BROADCAST_GROUPS", 20)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    path = random.Random(4).sample(range(-40, 40), 80)
    edges = [
        *zip(path, path[1:]),
        *((999, n) for n in range(100, 200)),
        (300, 301),
        (301, 300),
    ]
    result = connected_components(
        create_df(session, "a bigint, b bigint", [*edges, (7777, 7777)])
    )
    assert_rows_equal(
        result,
        find_connected_components({n for edge in edges for n in edge}, edges).items(),
    )
