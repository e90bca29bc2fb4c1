"""Test language identification from each evidence source when the others are missing, and on held-out text."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import collect_by_id, prose, with_conflicting_columns
from tests.support import to_multiset, create_df, read_table
from tripledger.llm import queries
from tripledger.llm.language import (
    EvidenceColumns,
    extract_declared_language,
    identify_languages,
    filter_by_language,
)
from tripledger.llm.letter_model import train_letter_model

PAGE = "doc_id long, text string, lang string, url string"
ALL_EVIDENCE = EvidenceColumns(declared="lang", address="url")
LANGUAGES = ("de", "en", "fr")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (tag, prose(seed, language=tag[:2].lower()))
        for tag in ("DE", "en-GB", "fr")
        for seed in range(30)
    ]
    rows += [(None, "unlabelled"), ("", ""), ("en", None)]
    return train_letter_model(create_df(spark, rows, "lang string, text string"))


def test_each_evidence_source_affects_prediction(spark, model):
    language_by_host = {
        "a.shop.example": "fr",
        "b.shop.example": "en",
        "news.test": "de",
        "blog.co.uk": "fr",
    }
    background_rows = [
        (prose(seed, language=language), None, f"https://{host}/{seed}")
        for host, language in language_by_host.items()
        for seed in range(60 if language == "fr" else 30)
    ]
    cases = {
        (prose("x", language="de"), "en", "https://a.shop.example/"): "de",
        (None, "EN-us", None): "en",
        ("", None, "http://new.at"): "de",
        ("123", None, "HTTP://user@B.shop.example.:80/a?b=c.de"): "en",
        (None, None, "www.news.test/page"): "de",
        (None, None, "//m.blog.co.uk"): "fr",
        ("Съешь же ещё этих мягких французских булок", "en", None): "und",
    }
    pages_df = create_df(
        spark,
        [(doc_id, *row) for doc_id, row in enumerate([*cases, *background_rows])],
        PAGE,
    )
    results_by_id = collect_by_id(identify_languages(pages_df, model, ALL_EVIDENCE))
    assert [results_by_id[doc_id]["language"] for doc_id in range(len(cases))] == list(
        cases.values()
    )
    assert [results_by_id[doc_id]["kept"] for doc_id in range(len(cases))] == [True] + [
        False
    ] * 6


def test_posterior_matches_manual_calculation(spark, model):
    rows = [
        (doc_id, prose(doc_id, language="de"), None, "a.site.fr")
        for doc_id in range(1, 4)
    ]
    rows += [
        (4, prose(4), None, "b.site.fr"),
        (5, prose(5), None, None),
        (0, None, "en", "a.site.fr"),
    ]
    prior = dict.fromkeys((*LANGUAGES, "und"), 1 / 4)
    for counts in map(
        Counter, [{"de": 3, "en": 2}, {"de": 3, "en": 1}, {"de": 3, "en": 1}, {"de": 3}]
    ):
        prior = {
            language: (counts[language] + 10 * prob) / (counts.total() + 10)
            for language, prob in prior.items()
        }
    weights = {**prior, "en": 20 * prior["en"], "fr": 5 * prior["fr"]}
    actual = collect_by_id(
        identify_languages(create_df(spark, rows, PAGE), model, ALL_EVIDENCE)
    )[0]
    assert (actual["language"], actual["confidence"]) == (
        "en",
        pytest.approx(weights["en"] / sum(weights.values())),
    )


def test_extracts_declared_language_from_html(spark):
    expected_by_html = {
        '<!DOCTYPE html><HTML class="x" LANG=de-AT>': "de",
        "<html><meta content='fr_FR' property='og:locale'>": "fr",
        '<html lang="en"><meta http-equiv="Content-Language" content="es">': "en",
        '<html data-lang="it"><p lang="es">': None,
        None: None,
    }
    pages_df = create_df(spark, [(html,) for html in expected_by_html], "html string")
    assert (
        dict(
            pages_df.select("html", extract_declared_language(F.col("html"))).collect()
        )
        == expected_by_html
    )


def test_filters_rows_by_evidence_only(spark, model):
    valid_rows = [
        *[(1, prose(1), "en", "a")] * 2,
        (None, prose(2), None, None),
        (2, prose(3, 200_000), "?", ""),
    ]
    invalid_rows = [
        (1, prose(1, language="fr"), "en", "a"),
        (None, None, None, None),
        (3, "", "en", "a"),
        (4, "12", "en", "a"),
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, valid_rows + invalid_rows, PAGE)
    )
    filtered_df = filter_by_language(
        docs_df, model, ALL_EVIDENCE, languages=["en", "de"]
    )
    assert filtered_df.columns == docs_df.columns and to_multiset(
        filtered_df, "doc_id", "text", "lang", "url"
    ) == Counter(valid_rows)


def test_handles_empty_input_missing_labels_and_ties(spark, model):
    empty_df = create_df(spark, [], PAGE)
    null_doc_df = create_df(spark, [(1, None, None, None)], PAGE)
    assert identify_languages(empty_df, model, ALL_EVIDENCE).count() == 0
    assert to_multiset(identify_languages(null_doc_df, model)) == {
        (1, "de", 0.25, None, False): 1
    }
    assert to_multiset(
        identify_languages(null_doc_df, train_letter_model(empty_df))
    ) == {(1, "und", 1.0, None, False): 1}


def test_identifies_language_of_held_out_documents(spark, medium_data):
    docs_df = queries.read_table(spark, medium_data, "documents")
    held_out_df = docs_df.filter("doc_id % 2 = 1")
    predictions_df = identify_languages(
        held_out_df,
        train_letter_model(docs_df.filter("doc_id % 2 = 0")),
        EvidenceColumns(address="source"),
    )
    assert (
        predictions_df.join(held_out_df, "doc_id")
        .filter("language = lang AND kept")
        .count()
        >= 0.98 * held_out_df.count()
    )


def test_query_covers_documents_and_pages(spark, small_data):
    actual = to_multiset(
        queries.corpus_languages(spark, small_data), "doc_id", "page_id", "language"
    )
    expected = Counter(
        (row["doc_id"], None, row["lang"])
        for row in read_table(small_data, "documents")
    )
    expected += Counter(
        (None, row["page_id"], row["url"].split("/")[3])
        for row in read_table(small_data, "pages")
    )
    assert (
        actual.total() == expected.total()
        and (actual - expected).total() <= 0.03 * actual.total()
    )
