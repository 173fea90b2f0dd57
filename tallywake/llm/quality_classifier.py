"""A k-nearest-neighbour document quality classifier based on latent semantic analysis (LSA).

A text's terms are its words and their *word shapes* (case, punctuation, repetition of the previous
word), so the features capture both content and style. The latent space is a truncated SVD of the
training examples' TF-IDF matrix. Scoring is a single pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from tallywake.llm.arrays import (
    find_words,
    is_space,
    lower_ascii,
    pack,
    chunk_texts,
    unpack,
)
from tallywake.llm.supervision import (
    in_fold,
    sample_labelled_examples,
    build_score_report,
)
from tallywake.llm.tables import DOCUMENTS, LABELS

MAX_EXAMPLES = 8_192
DIMENSIONS = 48
NEIGHBOURS = 9

# Bytes in none of these classes are lower-case or non-ASCII letters.
_BYTE_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:'\"()-",
    b"!?",
    b"#$%&*+/<=>@[\\]^_`{|}~",
)
_N_CLASSES = len(_BYTE_CLASSES) + 1
_N_SHAPE_TERMS = 2 * _N_CLASSES**3
_N_TERMS = 2_048
_PRODUCTS_PER_BLOCK = 2**21
# Weight neighbours by cosine similarity to this power, so a few close ones outweigh many distant ones.
_SIMILARITY_EXPONENT = 8
_PRIOR_WEIGHT = 1e-9


class QualityModel(NamedTuple):
    """IDF weights, LSA projection and labelled embeddings; under 2 MB with the default limits."""

    idf: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    dimensions: int = DIMENSIONS,
) -> QualityModel:
    """Fit the model on ``labels(doc_id, quality)`` and the full texts of ``docs(doc_id, text)``.

    ``max_examples`` limits the training sample, and therefore the data collected (4 KB per example)
    and broadcast. Null labels are ignored and texts are deduplicated.
    """

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tf_chunks = [
                _compute_term_frequencies(texts).astype(np.float16)
                for texts in chunk_texts(batch["text"])
            ]
            packed = pack(
                np.concatenate(tf_chunks).ravel(), np.arange(len(batch) + 1) * _N_TERMS
            )
            yield pa.record_batch({"terms": packed, "label": batch["label"]})

    examples = sample_labelled_examples(docs, labels, "quality", max_examples)
    table = examples.mapInArrow(extract_features, "terms binary, label int").toArrow()
    table = table.sort_by([("terms", "ascending"), ("label", "ascending")])
    tf = unpack(table["terms"], np.float16)[0].reshape(-1, _N_TERMS)

    idf = (1 + np.log((1 + len(tf)) / (1 + np.count_nonzero(tf, axis=0)))).astype("f4")
    tfidf = _apply_idf_weights(tf, idf)
    components = _top_singular_vectors(tfidf, dimensions)
    return QualityModel(
        idf,
        components,
        _l2_normalise(tfidf @ components),
        table["label"].to_numpy().astype("f8"),
    )


def quality_score(
    spark: SparkSession, model: QualityModel, neighbours: int = NEIGHBOURS
) -> Column:
    """Score ``text`` from 0 to 1 as the similarity-weighted fraction of positive nearest neighbours.

    Cosine similarity to every training example is computed exactly, and all ties with the k-th
    neighbour are included. A text with no similar examples, such as a null or empty one, gets the
    positive class prior; with no examples, every text scores 0.5. No other column is read, so
    duplicate rows and rows with nulls in other columns are scored normally.
    """
    broadcast_model = spark.sparkContext.broadcast(tuple(model))

    @arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        idf, components, vectors, labels = broadcast_model.value
        embeddings = [
            _apply_idf_weights(_compute_term_frequencies(chunk), idf) @ components
            for chunk in chunk_texts(texts)
        ]
        return pa.array(
            _compute_knn_scores(
                _l2_normalise(np.concatenate(embeddings)), vectors, labels, neighbours
            )
        )

    return score_texts("text")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a quality model trained on two thirds of the labels."""
    docs = DOCUMENTS.read(spark, data_dir)
    held_out = in_fold(1, 3)
    model = fit_quality_model(docs, LABELS.read(spark, data_dir).filter(~held_out))
    return build_score_report(docs, quality_score(spark, model), held_out)


def _compute_term_frequencies(texts: pa.Array) -> np.ndarray:
    """Return a document-term matrix of ``sqrt(term count / word count)``."""
    data, bounds = unpack(texts)
    words = find_words(lower_ascii(data), bounds, ~is_space(data))
    byte_to_class = np.zeros(256, np.int64)
    for class_id, class_bytes in enumerate(_BYTE_CLASSES, start=1):
        byte_to_class[list(class_bytes)] = class_id

    n_words = np.diff(words.bounds)
    rows = np.repeat(np.arange(len(texts)), n_words)
    shape_ids = np.zeros(len(rows), np.int64)
    shape_ids[1:] = (words.codes[1:] == words.codes[:-1]) & (rows[1:] == rows[:-1])
    for offsets in (words.starts, (words.starts + words.ends - 1) // 2, words.ends - 1):
        shape_ids = shape_ids * _N_CLASSES + byte_to_class[data[offsets]]
    word_ids = _N_SHAPE_TERMS + (words.hashes() % (_N_TERMS - _N_SHAPE_TERMS)).astype(
        np.int64
    )

    flat_indices = np.concatenate(
        (rows * _N_TERMS + shape_ids, rows * _N_TERMS + word_ids)
    )
    counts = np.bincount(flat_indices, minlength=len(texts) * _N_TERMS).reshape(
        -1, _N_TERMS
    )
    return np.sqrt(counts.astype("f4") / np.maximum(n_words, 1).astype("f4")[:, None])


def _apply_idf_weights(tf: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Apply IDF, then L2-normalise shape and word features separately to weight them equally."""
    tfidf = tf * idf
    for feature_block in (tfidf[:, :_N_SHAPE_TERMS], tfidf[:, _N_SHAPE_TERMS:]):
        feature_block /= _lengths(feature_block)
    return tfidf


def _lengths(rows: np.ndarray) -> np.ndarray:
    return np.maximum(np.sqrt(np.einsum("ij,ij->i", rows, rows)), 1e-12)[:, None]


def _l2_normalise(rows: np.ndarray) -> np.ndarray:
    return rows / _lengths(rows)


def _top_singular_vectors(matrix: np.ndarray, n_components: int) -> np.ndarray:
    """Return the top right singular vectors as columns, computed by subspace iteration."""
    basis = np.random.default_rng(0).standard_normal(
        (matrix.shape[1], 2 * n_components), np.float32
    )
    for _ in range(4):
        basis = np.linalg.qr(matrix.T @ (matrix @ basis)).Q
    return (
        basis @ np.linalg.svd(matrix @ basis, full_matrices=False).Vh[:n_components].T
    )


def _compute_knn_scores(
    queries: np.ndarray, vectors: np.ndarray, labels: np.ndarray, k: int
) -> np.ndarray:
    if not len(labels):
        return np.full(len(queries), 0.5)
    k = min(k, len(labels))
    block_size = max(1, _PRODUCTS_PER_BLOCK // len(labels))
    scores = []
    for start in range(0, len(queries), block_size):
        similarities = queries[start : start + block_size] @ vectors.T
        thresholds = np.maximum(np.partition(similarities, -k, axis=1)[:, [-k]], 1e-6)
        query_idx, example_idx = np.divmod(
            np.flatnonzero(similarities >= thresholds), len(labels)
        )
        weights = (
            similarities[query_idx, example_idx].astype("f8") ** _SIMILARITY_EXPONENT
        )
        positive_weight = np.bincount(
            query_idx, weights * labels[example_idx], len(similarities)
        )
        total_weight = np.bincount(query_idx, weights, len(similarities))
        scores.append(
            (positive_weight + _PRIOR_WEIGHT * labels.mean())
            / (total_weight + _PRIOR_WEIGHT)
        )
    return np.concatenate(scores)
