import random
import zlib

import numpy as np
import pytest

from tallywake.llm import quality_classifier
from tallywake.llm.quality_classifier import (
    fit_quality_model,
    quality_score,
    quality_scores,
)
from tallywake.llm.tables import DOCUMENTS, LABELS
from tests.llm.texts import (
    create_documents_df,
    make_edge_case_texts,
    generate_text,
    add_dirty_data,
)
from tests.support import add_file, assert_rows_equal, create_df, collect_tuples

# Transformations that turn synthetic text into low-quality examples.
TEXT_CORRUPTIONS = (
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", " | "),
    lambda text: " ".join(word for word in text.split() for _ in range(4)),
)


def generate_labeled_corpus(n_docs):
    rng = random.Random(1)
    texts = [generate_text(rng, rng.randint(30, 200)) for _ in range(n_docs)]
    texts[::3] = [rng.choice(TEXT_CORRUPTIONS)(text) for text in texts[::3]]
    return texts, [(n, int(n % 3 > 0), None) for n in range(n_docs)]


def test_held_out_documents_are_classified_without_label_leakage(spark, tmp_path):
    texts, labels = generate_labeled_corpus(200)
    held_out = [zlib.crc32(str(n).encode()) % 3 == 1 for n in range(200)]
    add_file(
        tmp_path,
        DOCUMENTS,
        [{"doc_id": n, "text": text} for n, text in enumerate(texts)],
    )
    add_file(
        tmp_path, LABELS, [(n, label ^ held_out[n], None) for n, label, _ in labels]
    )
    expected = [(n, held_out[n], label) for n, label, _ in labels]
    assert_rows_equal(quality_scores(spark, str(tmp_path)).drop("score"), expected)


def test_blockwise_knn_matches_brute_force_and_includes_ties(monkeypatch):
    monkeypatch.setattr(quality_classifier, "_PRODUCTS_PER_BLOCK", 200)
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(60, 3))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    examples = np.tile(vectors[:20], (2, 1))
    labels = rng.integers(0, 2, 40)
    expected = []
    for similarities in vectors[20:] @ examples.T:
        nearest = np.argsort(-similarities)[:4]
        expected.append(np.average(labels[nearest], weights=similarities[nearest] ** 8))
    scores = quality_classifier._compute_knn_scores(vectors[20:], examples, labels, 3)
    assert scores == pytest.approx(expected, abs=1e-5)


def test_training_sample_is_capped_and_all_dirty_rows_are_scored(spark):
    texts, labels = generate_labeled_corpus(60)
    docs = add_dirty_data(create_documents_df(spark, texts + make_edge_case_texts()))
    labels = [*labels, *labels, (60, None, 1), (None, 1, 1), (999, 1, 1)]
    model = fit_quality_model(
        docs, create_df(spark, LABELS.schema, labels), max_examples=25
    )
    assert len(model.labels) == 25
    scored = collect_tuples(docs.select("text", quality_score(spark, model)))
    assert len(scored) == docs.count() and all(0 <= score <= 1 for _, score in scored)
    assert [s for text, s in scored if not text] == pytest.approx(
        [model.labels.mean()] * 4
    )


def test_score_defaults_to_one_half_without_training_examples(spark):
    model = fit_quality_model(
        create_documents_df(spark, []), create_df(spark, LABELS.schema, [])
    )
    assert_rows_equal(
        create_documents_df(spark, ["a", None]).select(quality_score(spark, model)),
        [(0.5,)] * 2,
    )
    assert_rows_equal(
        create_documents_df(spark, []).select(quality_score(spark, model)), []
    )
