import random
import re

from tallywake.llm.license_templates import Template
from tallywake.llm.licenses import find_license_spans, scan_licenses
from tests.llm.texts import (
    ascii_lower,
    create_documents_df,
    make_edge_case_texts,
    add_dirty_data,
    words,
)
from tests.support import assert_rows_equal

PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
BSD_LICENSE_TEXT = (
    "Redistribution and use in source and binary forms, with or without modification, are"
    " permitted provided that the following conditions are met"
)


def brute_force_licenses(texts):
    for doc_id, text in enumerate(texts):
        tokens = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
        matches = [
            (start, label)
            for phrase, label in PHRASES.items()
            for start in range(len(tokens))
            if tokens[start : start + len(phrase.split())] == phrase.split()
        ]
        starts = [start for start, _ in matches]
        labels = ",".join(sorted({label for _, label in matches}))
        first = min(starts, default=None)
        last = max(starts, default=None)
        yield doc_id, len(tokens), len(matches), first, last, labels


def test_base_phrase_scan_matches_brute_force(spark):
    rng = random.Random(1)
    vocabulary = "MIT mit License license Apache general_public GENERAL public mité licenses 2".split()
    texts = [
        "".join(
            rng.choice(vocabulary) + rng.choice(" \n-, ")
            for _ in range(rng.randint(1, 40))
        )
        for _ in range(150)
    ]
    texts += [
        *make_edge_case_texts(),
        make_edge_case_texts()[-1] + " MIT License",
        "mit license " * 500,
    ]
    report = scan_licenses(add_dirty_data(create_documents_df(spark, texts)))
    assert_rows_equal(report.drop("labels", "score"), brute_force_licenses(texts))


def test_edited_notices_are_matched_across_diagonals_and_verified(spark):
    texts = [
        f"one two {BSD_LICENSE_TEXT} three",
        BSD_LICENSE_TEXT.replace("binary forms", "binary or other forms").replace(
            "following ", ""
        ),
        BSD_LICENSE_TEXT.replace("Redistribution", "Copying"),
        f"{BSD_LICENSE_TEXT}. {BSD_LICENSE_TEXT}",
        BSD_LICENSE_TEXT[:70],
        # Has enough votes on one alignment diagonal, but fails verification because five words differ.
        BSD_LICENSE_TEXT.replace("with or without modification, are", "a b c d e"),
    ]
    spans = find_license_spans(create_documents_df(spark, texts)).filter(
        "label is not null"
    )
    assert_rows_equal(
        spans["doc_id", "label", "start", "end", "similarity"],
        [
            (0, "bsd", 2, 23, 1.0),
            (1, "bsd", 0, 22, 18 / 21),
            (2, "bsd", 0, 21, 20 / 21),
            (3, "bsd", 0, 21, 1.0),
            (3, "bsd", 21, 42, 1.0),
        ],
    )


def test_labels_extend_base_labels(spark):
    texts = [
        "GNU Lesser General Public License. All rights reserved.",
        "CC BY-NC 4.0",
        "no",
        None,
    ]
    assert_rows_equal(
        scan_licenses(create_documents_df(spark, texts))[
            "doc_id", "base_labels", "labels", "score"
        ],
        [
            (0, "gpl", "all-rights-reserved,gpl,lgpl", 1.0),
            (1, "", "cc-by-nc", 1.0),
            (2, "", "", 0.0),
            (3, "", "", 0.0),
        ],
    )


def test_long_template_is_detected_from_excerpt(spark):
    template_words = words(random.Random(2), 300)
    docs = create_documents_df(
        spark, [" ".join(template_words[100:260]), " ".join(reversed(template_words))]
    )
    report = scan_licenses(docs, templates=[Template("own", " ".join(template_words))])
    assert_rows_equal(report["doc_id", "labels"], [(0, "own"), (1, "")])


def test_empty_input(spark):
    assert_rows_equal(scan_licenses(create_documents_df(spark, [])), [])
