"""Toxicity scoring tests. All insults and sentences are synthetic test data."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tallywake.llm.lexicon import LexiconAutomaton, allowed_edits
from tallywake.llm.tables import DOCUMENTS, LABELS
from tallywake.llm.toxic_context import TextContext
from tallywake.llm.toxicity import (
    drop_toxic,
    fit_toxicity_model,
    toxicity_score,
    toxicity_scores,
)
from tests.llm.texts import (
    create_documents_df,
    edit_distance,
    make_edge_case_texts,
    generate_text,
    add_dirty_data,
)
from tests.support import add_file, assert_rows_equal, create_df, collect_tuples


@pytest.fixture(scope="module")
def seed_model(spark):
    return fit_toxicity_model(
        create_documents_df(spark, []), create_df(spark, LABELS.schema, [])
    )


def scores(spark, model, texts):
    scored = create_documents_df(spark, texts).select("doc_id", toxicity_score(model))
    return [score for _, score in sorted(collect_tuples(scored))]


def test_automaton_matches_brute_force():
    rng = random.Random(1)

    def generate_word():
        return "".join(rng.choices("abé", k=rng.randint(1, 11)))

    terms = sorted({generate_word() for _ in range(40)} | {"abab*", "éba*"})
    lexicon = LexiconAutomaton(terms)
    for text in (generate_word() for _ in range(800)):
        expected = []
        for term_id, term in enumerate(terms):
            edits = edit_distance(
                term, text[: len(term) - 1] + "*" if "*" in term else text
            )
            if term[0] == text[0] and edits <= allowed_edits(term):
                expected.append((term_id, edits))
        assert list(lexicon.matches(text)) == expected


def test_stems_of_five_or_more_letters_accept_one_edit():
    rng = random.Random(4)

    def generate_word(max_length):
        return "".join(rng.choices("abé", k=rng.randint(3, max_length)))

    stems = sorted({generate_word(9) for _ in range(40)})
    lexicon = LexiconAutomaton(
        [f"{stem}*" for stem in stems] + [f"{stem}ababab" for stem in stems]
    )
    for text in (generate_word(12) for _ in range(400)):
        expected = []
        for term_id, stem in enumerate(stems):
            edits = min(edit_distance(stem, text[: n + 1]) for n in range(len(text)))
            if stem[0] == text[0] and edits <= (len(stem) >= 5):
                expected.append((term_id, edits))
        assert [
            match for match in lexicon.matches(text) if match[0] < len(stems)
        ] == expected


def test_learned_stem_with_typo_is_detected_with_lower_score(spark):
    rng = random.Random(5)
    texts = [
        f"{generate_text(rng, 60)} achlich{rng.choice('aeiouxyz')}" for _ in range(40)
    ]
    docs = create_documents_df(
        spark, texts + [generate_text(rng, 60) for _ in range(120)]
    )
    model = fit_toxicity_model(
        docs, docs.selectExpr("doc_id", "int(doc_id < 40) AS toxic")
    )
    assert "achlich*" in model.terms
    exact, one_typo, two_typos = scores(
        spark, model, ["achlichkeit", "achlchkeit", "ahlchkeit"]
    )
    assert exact > one_typo >= 0.5 and two_typos == 0


def test_detects_misspelled_and_obfuscated_insults(spark, seed_model):
    abusive = [
        "What an IDIOT.",
        "you idiott",
        "1d10t",
        "u mor*n!",
        "a$shole",
        "«hi» imbecille…",
    ]
    abusive += [make_edge_case_texts()[-1] + " moron"]
    benign = ["an oxymoron", "boron and mustard", "idiosyncratic", "100$ or 5!"]
    assert min(scores(spark, seed_model, abusive)) >= 0.5
    assert max(scores(spark, seed_model, benign)) == 0
    assert 0 < scores(spark, seed_model, ["a common idiom"])[0] < 0.5


def test_distinguishes_quotation_from_abuse(spark, seed_model):
    quoted = [
        'The sign read "keep out, you moron".',
        "“idiot” is rude",
        "> you idiot\nStop",
    ]
    quoted += ["Someone called the referee an idiot."]
    abusive = [
        '"Fine" is not enough, idiot, "ok"?',
        'A 5" nail, moron\nand "more"',
        "> hi\nidiot",
    ]
    assert (
        max(scores(spark, seed_model, quoted))
        < 0.5
        <= min(scores(spark, seed_model, abusive))
    )
    untargeted, targeted = scores(
        spark, seed_model, ["what an idiot", "you are an idiot"]
    )
    assert targeted > untargeted


def score_with_word_probabilities(probabilities, texts):
    context = TextContext(pa.array(texts, pa.string()))
    return context.scores(
        np.array([probabilities.get(word, 0.0) for word in context.vocabulary])
    )


def test_nearby_distinct_low_confidence_terms_boost_score():
    texts = [
        "grolk",
        "snarf",
        "grolk and grolk",
        f"grolk {'ba ' * 60} snarf",
        '"grolk and snarf"',
    ]
    first_term, second_term, repeated, distant, quoted, nearby = (
        score_with_word_probabilities(
            {"grolk": 0.25, "snarf": 0.25}, [*texts, "grolk and snarf"]
        )
    )
    assert quoted < first_term == second_term < repeated == distant < 0.5 < nearby


def test_learns_new_insults_without_label_leakage(spark, tmp_path):
    rng = random.Random(2)
    is_toxic = [n % 4 == 0 for n in range(240)]
    insults = ["grolk", *(f"snarf{suffix}" for suffix in "aeiouxyz")]
    texts = [
        f"{generate_text(rng, 60)} {' and '.join(rng.sample(insults, 2) if toxic else ['idiom'])}"
        for toxic in is_toxic
    ]
    add_file(
        tmp_path,
        DOCUMENTS,
        [{"doc_id": n, "text": text} for n, text in enumerate(texts)],
    )
    labels = [(n, None, int(toxic)) for n, toxic in enumerate(is_toxic)]
    add_file(tmp_path, LABELS, [*labels, (999, 1, 1), (None, 1, 1), (1, None, None)])
    result = sorted(collect_tuples(toxicity_scores(spark, str(tmp_path))))
    assert [predicted for *_, predicted in result] == is_toxic

    add_file(tmp_path, LABELS, [(n, None, 1) for n, held_out, *_ in result if held_out])
    assert_rows_equal(toxicity_scores(spark, str(tmp_path)), result)


def test_benign_words_in_toxic_near_duplicates_are_not_flagged(spark):
    text = generate_text(random.Random(3), 200)
    docs = create_documents_df(spark, [f"{text} idiot {n}" for n in range(300)])
    model = fit_toxicity_model(docs, docs.selectExpr("doc_id", "1 AS toxic"))
    assert scores(spark, model, [text]) == [0]


def test_drop_toxic_preserves_dirty_rows_and_all_columns(spark, seed_model):
    for texts in (make_edge_case_texts(), [None], []):
        docs = add_dirty_data(create_documents_df(spark, texts))
        assert_rows_equal(drop_toxic(docs, seed_model), collect_tuples(docs))
