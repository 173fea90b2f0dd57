"""The corpus tables and their declared schemas."""

from tallywake.sources.tables import Source

DOCUMENTS = Source(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
LABELS = Source("labels", "doc_id bigint, quality int, toxic int")
BENCHMARK = Source("benchmark", "item_id bigint, text string")
