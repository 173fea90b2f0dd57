import string

from pyspark.sql.functions import col, translate

from tallywake.llm.corpus import ascii_lower
from tallywake.llm.tables import DOCUMENTS
from tests.llm.texts import make_edge_case_texts
from tests.support import add_file, assert_rows_equal, get_physical_plan


def test_ascii_lower_changes_only_ascii_letters_and_uses_builtin_lower(spark, tmp_path):
    texts = make_edge_case_texts() + [
        "".join(map(chr, range(end))) for end in (128, 129, 1200)
    ]
    rows = [{"text": text} for text in texts]
    docs = DOCUMENTS.read_from(spark, add_file(tmp_path, DOCUMENTS, rows))
    result_df = docs.select(ascii_lower(col("text")).alias("text"))
    assert_rows_equal(
        result_df, [(text and text.encode().lower().decode(),) for text in texts]
    )
    assert "lower(" in get_physical_plan(result_df)


def test_ascii_lower_matches_translate_on_invalid_utf8(spark):
    # Synthetic invalid UTF-8 byte sequences.
    templates = [b"AI%cZ", b"AI%c", b"%c\x80I", b"I\x80%c"]
    rows = [(template % byte,) for template in templates for byte in range(128, 256)]
    text = col("raw").cast("string")
    expected = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    is_mismatch = ~ascii_lower(text).eqNullSafe(expected)
    assert spark.createDataFrame(rows, "raw binary").filter(is_mismatch).count() == 0
