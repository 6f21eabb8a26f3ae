from __future__ import annotations

import pytest
from pyspark.sql.functions import col

from peerlift.llm import queries
from peerlift.llm.language_id import UNDETERMINED, identify_languages, train_text_model
from peerlift.llm.web_pages import (
    extract_declared_language,
    extract_visible_text,
    with_url_parts,
)
from tests.llm.corpus import collect_sorted_by_id, add_conflicting_columns
from tests.support import data_dir

SENTENCES = {
    "de": "Der schnelle Fuchs springt über den faulen Hund, und die Kinder spielen nicht mehr auf der Straße.",
    "en": "The quick fox jumps over the lazy dog, and the children are no longer playing in the street.",
    "fr": "Le renard rapide saute par-dessus le chien paresseux, et les enfants ne jouent plus dans la rue.",
}


def make_html_page(body, declared_lang=None):
    return f"<html{f' lang={declared_lang}' if declared_lang else ''}><body><p>{body}</p></body></html>"


def make_crawl_df(spark, pages):
    return spark.createDataFrame(
        [(page_id, *page) for page_id, page in enumerate(pages)],
        "page_id long, url string, html string",
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [*SENTENCES.items(), (None, "unlabelled"), ("en", None)]
    return train_text_model(spark.createDataFrame(rows, "lang string, text string"))


def test_falls_back_to_weaker_signals_when_stronger_ones_are_missing(spark, model):
    background_pages = [
        ("https://shop.maison.example/a", make_html_page(SENTENCES["fr"]))
    ] * 30
    background_pages += [
        (f"https://site{i}.example/", make_html_page(SENTENCES["en"], "en"))
        for i in range(60)
    ]
    cases = [
        (
            "https://shop.maison.example/text",
            make_html_page(SENTENCES["de"] * 2000, "en"),
            "de",
        ),
        ("https://shop.maison.example/host", make_html_page("2026"), "fr"),
        ("https://blog.maison.example/domain", None, "fr"),
        ("https://made-up-host.de/suffix", "", "de"),
        ("https://unseen.test/declaration", make_html_page("", "FR-ca"), "fr"),
        ("https://other.example/unknown-declaration", make_html_page("", "tlh"), "en"),
        (None, None, "en"),
        ("not an address", make_html_page(SENTENCES["de"]), "de"),
    ]
    pages_df = add_conflicting_columns(
        make_crawl_df(spark, [case[:2] for case in cases] + background_pages),
        "language",
        "text",
        "vote",
        "page",
    )
    rows = collect_sorted_by_id(identify_languages(pages_df, model), "page_id")
    assert [row["language"] for row in rows[: len(cases)]] == [
        case[2] for case in cases
    ]
    assert len(rows) == len(cases) + len(background_pages) and all(
        1 / 3 <= row["confidence"] <= 1 for row in rows
    )
    assert [row["text_language"] for row in rows[:2]] == ["de", None] and rows[0][
        "text"
    ] == "text"


def test_page_is_excluded_from_own_prior_and_ties_resolve_to_first_language(
    spark, model
):
    declared_row = identify_languages(
        make_crawl_df(spark, [("http://a.example", make_html_page("", "fr"))]), model
    ).first()
    assert declared_row.confidence == pytest.approx(0.9 + 0.1 / 3, abs=0.02)
    no_signal_row = identify_languages(
        make_crawl_df(spark, [("http://a.example", None)]), model
    ).first()
    assert (no_signal_row.language, no_signal_row.confidence) == (
        "de",
        pytest.approx(1 / 3),
    )


def test_handles_empty_training_data_and_empty_crawl(spark):
    untrained_model = train_text_model(
        spark.createDataFrame([], "lang string, text string")
    )
    assert (
        untrained_model.languages == [UNDETERMINED]
        and identify_languages(make_crawl_df(spark, []), untrained_model).collect()
        == []
    )


def test_identifies_held_out_document_languages_from_text(spark):
    docs_df = queries.read_table(spark, data_dir("sf0.01"), "documents")
    held_out_df = docs_df.filter("doc_id % 3 = 0").selectExpr(
        "lang", "text AS html", "'http://' || source || '.example' AS url"
    )
    predictions_df = identify_languages(
        held_out_df, train_text_model(docs_df.filter("doc_id % 3 > 0"))
    )
    assert predictions_df.selectExpr("avg(int(language = lang))").first()[0] > 0.97


def test_text_language_matches_declared_language_for_most_sample_pages(spark):
    predictions_df = queries.page_languages(spark, data_dir("sf0.01"))
    assert (
        predictions_df.selectExpr(
            "avg(int(text_language = declared_language))"
        ).first()[0]
        > 0.95
    )


def test_extracts_visible_text_and_declared_language_from_html(spark):
    cases = {
        '<HTML class=x xml:lang="De-AT"><script>var t="</p>";</script><nav>menu</nav>a': (
            "a",
            "de",
        ),
        "a &amp; b<!-- c --> 1 < 2": ("a b 1 < 2", None),
        '<html><meta content="fr" http-equiv="Content-Language"><p lang="es">x<style>never closed': (
            "x",
            "fr",
        ),
        '<html lang="">' + "<!--" * 20_000: ("", None),
    }
    pages_df = spark.createDataFrame([(html,) for html in cases], "html string")
    rows = pages_df.select(
        extract_visible_text(col("html")), extract_declared_language(col("html"))
    ).collect()
    assert [
        (" ".join(text.split()), declared_lang) for text, declared_lang in rows
    ] == list(cases.values())


def test_parses_urls_into_host_domain_and_suffix(spark):
    cases = {
        "HTTPS://user@WWW.Shop.co.uk.:8080/a?b": (
            "www.shop.co.uk",
            "shop.co.uk",
            "co.uk",
        ),
        "http://a.b.disco.de#top": ("a.b.disco.de", "disco.de", "de"),
        "//intranet": ("intranet", "intranet", "intranet"),
        "": (None, None, None),
    }
    url_parts_df = with_url_parts(
        spark.createDataFrame([(url,) for url in cases], "url string")
    )
    assert {row.url: row[1:] for row in url_parts_df.collect()} == cases
