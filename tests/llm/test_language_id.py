"""Language identification tests using synthetic languages generated from syllables."""

import random

import pytest

from hazemark.llm import queries
from hazemark.llm.corpus import read_table
from hazemark.llm.language_id import (
    drop_unidentified,
    fit_language_model,
    identify_languages,
)
from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpora import make_corpus, make_empty_corpus, make_edge_case_corpus

LATIN_STYLE = "ka lo mi ra tu ne"
GREEK_STYLE = "κα λο μι ρα τυ νε"
OTHER = "sch ber ung ein ach pf"


def generate_text(seed: int, num_words: int, syllables: str) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on data where 'aa' uses two scripts and 20% of the texts labelled 'bb' are actually 'aa'."""
    sources = (
        [("aa", LATIN_STYLE)] * 5
        + [("aa", GREEK_STYLE)] * 3
        + [("bb", OTHER)] * 4
        + [("bb", LATIN_STYLE)]
    )
    rows = [
        (lang, generate_text(seed, 5 + seed * 37 % 200, syllables))
        for seed, (lang, syllables) in enumerate(sources * 20)
    ]
    rows += [(None, "unlabelled"), ("cc", None), ("cc", "123")]
    return fit_language_model(
        make_df(spark, "lang string, text string", rows), sample_per_language=80
    )


def test_identifies_all_language_variants_despite_label_noise(spark, model):
    texts = [
        generate_text(1000 + num_words, num_words, style)
        for style in (LATIN_STYLE, GREEK_STYLE, OTHER)
        for num_words in (3, 50, 5000)
    ]
    predictions = collect_sorted_rows(
        identify_languages(make_corpus(spark, [text.upper() for text in texts]), model)
    )
    assert [(lang, rejected) for _, lang, _, rejected in predictions] == [
        ("aa", False)
    ] * 6 + [("bb", False)] * 3
    assert set(model.languages) == {"aa", "bb"} and model.languages.count("aa") > 1


def test_unknown_languages_get_nearest_label_but_are_rejected(spark, model):
    texts = [
        generate_text(1, 100, "жи ву го да ры"),
        generate_text(2, 100, "xy wo qi zed vo"),
        "12 + 3",
        None,
        generate_text(3, 100, OTHER),
    ]
    docs = make_corpus(spark, texts)
    predictions = collect_sorted_rows(identify_languages(docs, model))
    assert [rejected for *_, rejected in predictions] == [True] * 4 + [False]
    assert [lang == "und" for _, lang, *_ in predictions] == [
        False,
        False,
        True,
        True,
        False,
    ]
    assert collect_sorted_rows(drop_unidentified(docs, model)) == [(4, texts[4])]


def test_handles_edge_cases(spark):
    docs = make_edge_case_corpus(spark)
    predictions = collect_sorted_rows(
        identify_languages(docs, fit_language_model(docs)),
        "doc_id",
        "lang_pred",
        "rejected",
    )
    assert predictions == [
        (doc_id, *(("und", True) if doc_id in (3, 4) else ("en", False)))
        for doc_id in (None, 1, 1, 2, 3, 4, 5)
    ]

    empty_model = fit_language_model(make_empty_corpus(spark))
    assert identify_languages(make_empty_corpus(spark), empty_model).isEmpty()
    assert collect_sorted_rows(drop_unidentified(docs, empty_model), "doc_id") == [
        (None,),
        (1,),
        (1,),
        (2,),
        (5,),
    ]


def test_held_out_accuracy_and_rejection_rate(spark, sample_folder):
    predictions = queries.language_id(spark, sample_folder).join(
        read_table(spark, sample_folder), "doc_id"
    )
    count, accuracy, rejection_rate, scores_in_range = (
        predictions.filter("held_out")
        .selectExpr(
            "count(*)",
            "avg(int(lang = lang_pred))",
            "avg(int(rejected))",
            "every(score between 0 and 1)",
        )
        .first()
    )
    assert count > 200 and accuracy > 0.98 and rejection_rate < 0.02 and scores_in_range
