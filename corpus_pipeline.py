"""Pipeline that prepares a training corpus, from raw documents to token records.

Each stage takes the session, the previous stage's output and the data directory. Its result is
materialized as Parquet, so losing an executor requires recomputing at most one stage.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from tallywake.cli import get_spark_session
from tallywake.llm.corpus import repartition_if_small
from tallywake.llm.decontamination import drop_contaminated
from tallywake.llm.jaccard_join import drop_near_duplicates
from tallywake.llm.mixing import mix_documents
from tallywake.llm.tables import BENCHMARK, DOCUMENTS
from tallywake.llm.token_records import export_tokens
from tallywake.llm.toxicity import drop_toxic, fit_toxicity_model_from_dir
from tallywake.sources.files import materialize

_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows classified as toxic by a lexicon trained on the labels in ``sf_dir``.

    Rows are scored independently on their text, so null texts, empty texts and duplicates are kept.
    As in all stages, columns not in ``documents`` are dropped and empty input gives empty output.
    """
    return drop_toxic(
        repartition_if_small(docs.select(_COLUMNS)),
        fit_toxicity_model_from_dir(spark, sf_dir),
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each cluster of texts linked by 80% five-word shingle similarity.

    Texts without words never count as near-duplicates and are kept. Rows are deduplicated by id,
    and rows with a null id are dropped.
    """
    return drop_near_duplicates(docs.select(_COLUMNS))


def without_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows containing a benchmark passage from ``sf_dir``; null and empty texts are kept."""
    return drop_contaminated(docs.select(_COLUMNS), BENCHMARK.read(spark, sf_dir))


def mixed_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times to match the target source weights.

    Null is treated as its own source. Texts without words and rows with a null id are dropped;
    rows that share an id count once.
    """
    return mix_documents(docs.select(_COLUMNS))


def as_token_records(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write one token record per row, treating null text as empty, and read the records back."""
    return export_tokens(docs, folder)


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_text),
    ("mixing", mixed_by_source),
    ("token_records", as_token_records),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, records_dir: str | None = None
) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Token records are written to ``records_dir``, which defaults to a new work directory.
    """
    docs = DOCUMENTS.read(spark, sf_dir)
    for name, stage in STAGES:
        stage_kwargs = {"folder": records_dir} if stage is as_token_records else {}
        docs = materialize(stage(spark, docs, sf_dir, **stage_kwargs), name)
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data", required=True, help="the folder that holds <table>.parquet"
    )
    parser.add_argument(
        "--out", required=True, help="a new folder for the token records"
    )
    args = parser.parse_args()
    print(
        f"{run_pipeline(get_spark_session(), args.data, args.out).count()} records written to {args.out}"
    )
