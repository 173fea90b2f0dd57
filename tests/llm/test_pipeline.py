import random

import pytest

from corpus_pipeline import STAGES, run_pipeline
from tallywake.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from tallywake.sources.files import materialize
from tests.llm.texts import (
    create_documents_df,
    make_edge_case_texts,
    generate_text,
    add_dirty_data,
)
from tests.support import add_file, assert_rows_equal, collect_tuples


@pytest.fixture
def data_dir(tmp_path):
    """Write 20 clean documents, a toxic one (20), exact and near duplicates (21, 22) and a benchmark leak (23)."""
    rng = random.Random(1)
    texts, benchmark_text = [generate_text(rng, 100) for _ in range(20)], generate_text(
        rng, 30
    )
    texts += [f"{generate_text(rng, 50)} You idiot.", texts[0], f"{texts[1]} ba"]
    texts += [f"{generate_text(rng, 80)} {benchmark_text}"]
    rows = [(n, text, None, "ab"[n % 2], None) for n, text in enumerate(texts)]
    add_file(tmp_path, DOCUMENTS, rows)
    add_file(tmp_path, LABELS, [(n, 1, int(n == 20)) for n in range(24)])
    add_file(tmp_path, BENCHMARK, [(0, benchmark_text)])
    return str(tmp_path)


def ids(df):
    return sorted(doc_id for (doc_id,) in collect_tuples(df.select("doc_id").dropna()))


def test_pipeline_filters_bad_documents_then_mixes_and_encodes(spark, data_dir):
    # Source a hits its upsampling cap of two copies, leaving budget for one copy of source b.
    assert ids(run_pipeline(spark, data_dir)) == sorted([*range(20), *range(0, 20, 2)])


@pytest.mark.parametrize(("name", "stage"), STAGES)
def test_each_stage_handles_dirty_and_empty_input(spark, data_dir, name, stage):
    docs = create_documents_df(spark, make_edge_case_texts())
    result = materialize(stage(spark, add_dirty_data(docs), data_dir), name)
    assert set(ids(result)) == set(
        range(4 if name == "mixing" else 0, len(make_edge_case_texts()))
    )
    assert name == "token_records" or result.dtypes == docs.dtypes
    assert_rows_equal(stage(spark, create_documents_df(spark, []), data_dir), [])
