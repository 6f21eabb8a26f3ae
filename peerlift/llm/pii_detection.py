"""Detecting personal data with regular expressions and a list of given names, in built-in SQL functions alone.

A mention is an email, IP or hardware address, a card, bank account, social security or phone number, a listed
given name, or a surname. Surnames are the capitalised words after a title or a given name; once a document has
shown a word to be one, it is a mention wherever else it stands in that document.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    flatten,
    format_string,
    lit,
    lower,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    split,
    transform,
    translate,
    when,
)

NamePools = Mapping[tuple[str, str], Sequence[str]]

# Common given names that are not also ordinary words, by script and by the gender they usually signal.
GIVEN_NAMES: NamePools = {
    (
        "latin",
        "feminine",
    ): "alice anna barbara carmen claudia elizabeth emily emma hannah ingrid isabel jennifer "
    "jessica julia laura lucía margaret maria mary olivia patricia sarah sophie susan".split(),
    (
        "latin",
        "masculine",
    ): "andrew anthony charles daniel david edward françois george hans henry james javier "
    "john joseph juan klaus matthew michael paul peter pierre richard robert thomas william".split(),
    (
        "cyrillic",
        "feminine",
    ): "анна екатерина елена ирина мария наталья ольга светлана татьяна юлия".split(),
    (
        "cyrillic",
        "masculine",
    ): "александр алексей андрей владимир дмитрий иван михаил николай павел сергей".split(),
    ("greek", "feminine"): "αικατερίνη βασιλική δήμητρα ελένη ιωάννα μαρία".split(),
    (
        "greek",
        "masculine",
    ): "γεώργιος δημήτριος ιωάννης κωνσταντίνος νικόλαος χρήστος".split(),
}

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_EMAIL = r"[\p{L}\p{N}_][\p{L}\p{N}_.%+-]{0,63}+@[\p{L}\p{N}-]{1,63}+(?:\.[\p{L}\p{N}-]{1,63}+){1,8}"
# The first of these that matches names the kind. Card numbers need no valid check digit: a mistyped one is private too.
_NUMBERS = {
    "ip": rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)",
    "card": r"(?<!\d\.)(?:\d{14,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})",
    "ssn": r"\d{3}-\d\d-\d{4}",
    "phone": r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+\d{1,3}(?: ?\(\d{1,4}\))?(?:[ -]?\d){7,12}",
}
_HEX_PAIR = r"\p{XDigit}{2}"
_HEX_GROUP = r"\p{XDigit}{1,4}+"
# An IPv6 address must open as a global or a local one does, which tells it from a scoped name in source code.
_HEX_ADDRESSES = {
    "mac": rf"{_HEX_PAIR}(?:(?::{_HEX_PAIR}){{5}}|(?:-{_HEX_PAIR}){{5}})",
    "ipv6": rf"(?i:[23]\p{{XDigit}}{{3}}|f[cd]{_HEX_PAIR}|fe80)"
    rf"(?:(?::{_HEX_GROUP}){{7}}|(?::{_HEX_GROUP}){{0,5}}:(?::{_HEX_GROUP}){{1,6}})",
}
# The published lengths of European bank account numbers (IBAN), each with its countries.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|NL",
    20: "AT|EE|LT|LU",
    21: "CH|HR|LV",
    22: "BG|DE|GB|IE",
    24: "CZ|ES|RO|SE|SK",
    25: "PT",
    27: "FR|GR|IT",
    28: "HU|PL",
}
_IBAN = "|".join(
    rf"(?:{countries})\d\d(?: ?[A-Z\d]){{{length - 4}}}"
    for length, countries in _IBAN_COUNTRIES.items()
)
_TITLE = r"(?:Mrs?|Ms|Mx|Dr|Prof|Herr|Frau|Mme|Sra?)\.?"
_CAPITALISED_WORD = r"\p{Lu}\p{L}{1,29}+(?:-\p{Lu}\p{L}{1,29}+)?"
_WORD_START = r"(?<![\p{L}\p{N}_])"
_WORD_END = r"(?![\p{L}\p{N}_])"


def _name_pattern(names: NamePools) -> str:
    return (
        "(?iu:"
        + "|".join(re.escape(name) for pool in names.values() for name in pool)
        + ")"
    )


def _mention_pattern(names: NamePools, surnames: Column) -> Column:
    """The lookaheads let the scan pass over an ordinary word without trying every alternative."""
    numbers = "|".join(_NUMBERS.values())
    addresses = "|".join(_HEX_ADDRESSES.values())
    codes = rf"(?={_HEX_GROUP}[:-])(?:{addresses})|(?=[A-Z]{{2}}\d)(?:{_IBAN})|(?=[\d+(])(?:{numbers})"
    opening = rf"{_WORD_START}(?:{_EMAIL}|{codes}|(?=\p{{Lu}})(?:{_name_pattern(names)}"
    return concat(lit(opening), surnames, lit(f")){_WORD_END}"))


def contains_pii(text: Column, names: NamePools) -> Column:
    """Whether a text holds any personal data."""
    return regexp_like(
        text, _mention_pattern(names, lit(f"|{_TITLE} {_CAPITALISED_WORD}"))
    )


def split_at_mentions(docs: DataFrame, text: Column, names: NamePools) -> DataFrame:
    """Add ``mentions`` in order, and the ``gaps`` of text before, between and after them."""
    following = f"(?= ({_CAPITALISED_WORD}(?: {_CAPITALISED_WORD})?){_WORD_END})"
    named = rf"{_WORD_START}(?=\p{{Lu}})(?:{_TITLE}|{_name_pattern(names)}){following}"
    words = flatten(
        transform(
            regexp_extract_all(text, lit(named)), lambda found: split(found, "[ -]")
        )
    )
    surnames = array_join(
        transform(array_distinct(words), lambda word: format_string("|(?iu:%s)", word)),
        "",
    )
    pattern = col("pattern")
    return (
        docs.withColumn("pattern", _mention_pattern(names, surnames))
        .withColumns(
            {
                "mentions": regexp_extract_all(text, pattern, 0),
                "gaps": split(text, pattern),
            }
        )
        .drop("pattern")
    )


def classify_mention(mention: Column, names: NamePools) -> Column:
    """``email``, ``mac``, ``ipv6``, ``iban``, ``ip``, ``card``, ``ssn``, ``phone``, ``given_name`` or ``surname``."""
    patterns = {
        "email": _EMAIL,
        **_HEX_ADDRESSES,
        "iban": _IBAN,
        **_NUMBERS,
        "given_name": _name_pattern(names),
    }
    kinds = (
        when(mention.rlike(f"^(?:{body})$"), kind) for kind, body in patterns.items()
    )
    return coalesce(*kinds, lit("surname"))


def normalise_mention(mention: Column, kind: Column) -> Column:
    """What all spellings of one entity share: its lower case, without any separators or telephone country code.

    An IPv6 address keeps its colons, so its short and its long form are two entities.
    """
    digits = regexp_replace(mention, r"^\+(?:[17]|\d\d)|\D", "")
    return (
        when(kind.isin("card", "ssn", "phone"), digits)
        .when(kind.isin("iban", "mac"), translate(lower(mention), " :-", ""))
        .otherwise(lower(mention))
    )
