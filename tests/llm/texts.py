"""Helpers for building small test corpora. All text, including abusive text, is synthetic."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallywake.llm.tables import DOCUMENTS
from tests.support import create_df

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu ñé".split()

# Column names the operators use internally, for testing name collisions.
CONFLICTING_COLUMN_NAMES = (
    "at band copies count digest dropped edits group key keys label leaks lines load n piece"
    " region score shard size slice start taken target words component_id kept held_out"
).split()


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(rng: random.Random, n_words: int) -> str:
    """Generate sentences of synthetic words, separated by spaces or newlines."""
    remaining_words = words(rng, n_words)
    sentences = []
    while remaining_words:
        length = rng.randint(5, 15)
        sentences.append(
            " ".join(remaining_words[:length]).capitalize()
            + rng.choice([". ", ". ", ".\n"])
        )
        del remaining_words[:length]
    return "".join(sentences).strip()


def make_edge_case_texts() -> list[str | None]:
    long_text = generate_text(random.Random(99), 30_000)
    return [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "\n\n",
        "x",
        "É é İ 😀\x00 漢字",
        "ab " * 400,
        long_text,
    ]


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def create_documents_df(spark: SparkSession, texts, **column_fns) -> DataFrame:
    """Create documents with IDs starting at 0. Other columns are computed from the ID by ``column_fns``, or null."""
    rows = [
        {"doc_id": doc_id, "text": text}
        | {name: fn(doc_id) for name, fn in column_fns.items()}
        for doc_id, text in enumerate(texts)
    ]
    return create_df(spark, DOCUMENTS.schema, rows)


def add_dirty_data(docs: DataFrame) -> DataFrame:
    """Duplicate every row, add a copy of document 0 with a null ID, and add columns with conflicting names."""
    null_id_docs = docs.filter("doc_id = 0").withColumn(
        "doc_id", lit(None).cast("long")
    )
    return (
        docs.union(docs)
        .union(null_id_docs)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("other")))
    )


def edit_distance(a, b, anywhere_in_b: bool = False) -> int:
    row = [0] * (len(b) + 1) if anywhere_in_b else list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return min(row) if anywhere_in_b else row[-1]
