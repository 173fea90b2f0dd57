import os
import random
import struct
import zlib
from itertools import accumulate, count
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tallywake.llm.encoder import Encoder
from tallywake.llm.token_records import (
    TOKENIZER_FILE,
    export_tokens,
    read_index,
    read_shuffled,
    read_token_records,
    write_token_records,
)
from tests.llm.texts import (
    create_documents_df,
    make_edge_case_texts,
    generate_text,
    add_dirty_data,
)
from tests.support import assert_rows_equal, collect_tuples


def tokenizer_path(name=TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_token_sequences(texts, name=TOKENIZER_FILE, end_id=2):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    encoded = (
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    )
    return [struct.pack(f"<{len(ids) + 1}I", *ids, end_id) for ids in encoded]


def starts(packed):
    return accumulate((len(ids) // 4 for ids in packed), initial=0)


@pytest.mark.parametrize(
    ("name", "by_word", "end_id"),
    [(TOKENIZER_FILE, True, 2), ("byte_bpe_50k.json", False, 70_000)],
)
def test_round_trip_across_multiple_files(spark, tmp_path, name, by_word, end_id):
    rng = random.Random(1)
    fragments = [*"aZ.,'st 1\n\x0b\x1c\x85 ́ΣİÉ😀", "<|endoftext|>", "'ll", "word"]
    texts = [
        "".join(rng.choices(fragments, k=60)) for _ in range(300)
    ] + make_edge_case_texts()
    docs = create_documents_df(spark, texts).repartition(3)
    output_dir = str(tmp_path / "with space")
    write_token_records(docs, output_dir, tokenizer_path(name), end_id, by_word, 60_000)

    expected = encode_token_sequences(texts, name, end_id)
    assert len(list(Path(output_dir, "records").glob("*.rec"))) > 2
    assert_rows_equal(
        read_token_records(spark, output_dir), zip(count(), starts(expected), expected)
    )
    rows, same_seed_rows, other_seed_rows = (
        collect_tuples(read_shuffled(spark, output_dir, seed)["doc_id", "ids"])
        for seed in (1, 1, 2)
    )
    assert rows == same_seed_rows != other_seed_rows and rows != sorted(rows) == list(
        enumerate(expected)
    )


def test_exports_one_record_per_row_in_id_order(spark):
    texts = [generate_text(random.Random(2), 30), None]
    doc_ids = [None, 0, 0, 1, 1]
    packed = encode_token_sequences([texts[0]] * 3 + [None] * 2)
    expected = zip(
        doc_ids, starts(packed), [len(p) // 4 for p in packed], map(zlib.crc32, packed)
    )
    assert_rows_equal(
        export_tokens(add_dirty_data(create_documents_df(spark, texts))), expected
    )


def test_record_framing_and_corruption_detection(spark, tmp_path):
    def masked_crc(data):
        crc = zlib.crc32(data)
        return struct.pack(
            "<I", ((crc >> 15) + (crc % 2**15 << 17) + 0xA282EAD8) % 2**32
        )

    write_token_records(
        create_documents_df(spark, [""]), str(tmp_path), tokenizer_path()
    )
    record_path = tmp_path / "records" / "00000.rec"
    payload = struct.pack("<q?BH", 0, True, 2, 2)
    length = struct.pack("<Q", len(payload))
    record = length + masked_crc(length) + payload + masked_crc(payload)
    assert record_path.read_bytes() == record
    assert_rows_equal(read_index(spark, str(tmp_path)), [(0, 0, 0, len(record), 1)])

    # Corrupt the file in two ways: change a token ID, and truncate the record.
    for corrupted in (record[:-6] + b"\3" + record[-5:], record[:-3]):
        record_path.write_bytes(corrupted)
        with pytest.raises(PythonException, match="is damaged"):
            read_token_records(spark, str(tmp_path)).collect()


def test_empty_input(spark):
    assert_rows_equal(export_tokens(create_documents_df(spark, [])), [])


def test_by_word_encoding_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="word by word"):
        Encoder(
            Path(tokenizer_path("byte_bpe_50k.json")).read_text("utf-8"),
            2,
            by_word=True,
        )
