"""Linear-time column expressions that extract a web page's visible text, declared language and URL parts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
)

# Code, comments and boilerplate are often in a different language from the page. Unclosed ones match to end of input.
_BOILERPLATE = (
    r"(?is)<(?:!--.*?(?:-->|\z)|(script|style|nav|footer|aside)\b.*?(?:</\1\s*>|\z))"
)
_MARKUP = r"<[a-zA-Z/!?][^<>]*+>|&#?\w{1,10};"
_LANGUAGE_TAG = r"""\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])"""
_DECLARATIONS = (
    rf"(?i)<html\b[^<>]*?[\s:]lang{_LANGUAGE_TAG}",
    rf"(?i)<meta\b(?=[^<>]*(?:content-language|og:locale))[^<>]*?\scontent{_LANGUAGE_TAG}",
)
_HOST = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+?)\.?(?:[/?#:\s]|$)"
_SUFFIX = r"(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+)$"


def extract_visible_text(html: Column) -> Column:
    """Strip boilerplate from the HTML, and replace each tag and character reference with a space."""
    return regexp_replace(regexp_replace(html, _BOILERPLATE, " "), _MARKUP, " ")


def extract_declared_language(html: Column) -> Column:
    """Return the primary language code from the ``html`` element, falling back to ``meta``; null if undeclared."""
    return lower(
        coalesce(
            *(
                nullif(regexp_extract(html, pattern, 1), lit(""))
                for pattern in _DECLARATIONS
            )
        )
    )


def with_url_parts(pages: DataFrame) -> DataFrame:
    """Add the ``host``, ``domain`` and ``suffix`` of ``url``: ``www.shop.co.uk``, ``shop.co.uk`` and ``co.uk``."""
    return pages.withColumn(
        "host", nullif(regexp_extract(lower("url"), _HOST, 1), lit(""))
    ).withColumns(
        {
            "domain": regexp_extract("host", rf"(?<![^.])(?:[^.]+\.)?{_SUFFIX}", 0),
            "suffix": regexp_extract("host", rf"(?<![^.]){_SUFFIX}", 0),
        }
    )
