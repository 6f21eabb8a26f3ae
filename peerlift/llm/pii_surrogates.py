"""Replace PII with keyed surrogates of the same type, using only built-in SQL functions.

All mentions of an entity map to one surrogate regardless of document or formatting, and no two entities share
a surrogate. A given name maps to another name of the same script and gender. Other entities are randomised
character by character, preserving script and character class (digit, vowel, consonant). Country codes,
top-level domains and gendered surname endings are preserved, and cards and bank accounts get valid check
digits. The mapping cannot be reproduced without the key.

Only documents containing PII are materialized and shuffled. Entities are deduplicated before the collision
check, so a very frequent entity adds no extra cost. Intermediate tables contain the original values and query
plans contain the key: keep ``spark.checkpoint.dir`` and event logs as private as the corpus.
"""

from __future__ import annotations

import hmac
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    format_string,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_extract,
    sha2,
    split,
    struct,
    substring,
    transform,
    when,
)

from peerlift.llm.columns import whole_text, apply_with_passthrough
from peerlift.llm.pii_detection import (
    GIVEN_NAMES,
    NamePools,
    normalise_mention,
    contains_pii,
    classify_mention,
    split_at_mentions,
)
from peerlift.sources.scratch import materialize, materialize_lookup

MAX_ATTEMPTS = 12


def _char_range(first: str, count: int) -> str:
    return "".join(map(chr, range(ord(first), ord(first) + count)))


# Each character is replaced from the alphabet of the first character class it matches.
_ALPHABETS = {
    r"\p{N}": "0123456789",
    "[aeiouà-æè-ïò-öø-ü]": "aeiou",
    "[аеёиоуыэюя]": "аеиоуя",
    r"\p{IsCyrillic}": "бвгдзклмнпрстфхш",
    "[αάεέηήιίοόυύωώ]": "αεηιοω",
    r"\p{IsGreek}": "βγδζθκλμνπρτφχ",
    r"\p{IsHebrew}": _char_range("א", 27),
    r"\p{IsArabic}": _char_range("ب", 19),
    r"\p{IsDevanagari}": _char_range("क", 37),
    r"\p{IsHiragana}": _char_range("あ", 82),
    r"\p{IsKatakana}": _char_range("ア", 82),
    r"\p{IsHangul}": _char_range("가", 128),
    r"\p{IsHan}": _char_range("一", 128),
    r"\p{L}": "bcdfghklmnprstvz",
}
# Surname endings that mark gender in Slavic languages and Greek.
_GENDERED_ENDING = (
    r"(?<=\p{L}{2})(?:[оеё]ва?|ина?|ск(?:ий|ая)|[oe]va?|[sc]k[ia]|[οό]ς|[ηή]ς|ου)$"
)
_ENTITIES_TYPE = "array<struct<kind:string, start:long, end:long>>"


def _keyed_hash(key: str, *parts: Column) -> Column:
    return sha2(concat(lit(key), sha2(concat_ws("\n", lit(key), *parts), 256)), 256)


def _randomise_chars(text: Column, seed: Column) -> Column:
    def randomise_char(character: Column, index: Column) -> Column:
        choices = (
            when(
                character.rlike(pattern),
                substring(
                    lit(alphabet), pmod(F.hash(seed, index), len(alphabet)) + 1, 1
                ),
            )
            for pattern, alphabet in _ALPHABETS.items()
        )
        return coalesce(*choices, character)

    return array_join(transform(split(text, ""), randomise_char), "")


def _propose_surrogates(entities: DataFrame, key: str, attempt: int) -> DataFrame:
    """Add a candidate ``surrogate``. Surnames are seeded by stem so that their gendered forms stay consistent."""
    kind, entity = col("kind"), col("entity")
    preserved_suffix = (
        when(kind == "surname", regexp_extract(entity, _GENDERED_ENDING, 0))
        .when(kind == "email", regexp_extract(entity, r"\.[^.]+$", 0))
        .otherwise("")
    )
    octets = """transform(split(entity, '[.]'), (octet, at) -> CASE length(octet)
        WHEN 1 THEN 1 + pmod(hash(seed, at), 9)
        WHEN 2 THEN 10 + pmod(hash(seed, at), 90)
        ELSE 100 + pmod(hash(seed, at), 155) END)"""
    luhn_sum = """aggregate(
        transform(split(reverse(card), ''), (digit, at) ->
            if(at % 2 = 0, array(0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[int(digit)], int(digit))),
        0, (total, term) -> total + term)"""
    iban_remainder = """aggregate(
        transform(split(substr(drawn, 5) || left(entity, 2) || '00', ''), character -> int(conv(character, 36, 10))),
        0, (remainder, number) -> (remainder * if(number < 10, 10, 100) + number) % 97)"""
    return (
        entities.withColumn("kept_end", preserved_suffix)
        .withColumn("stem", expr("left(entity, length(entity) - length(kept_end))"))
        .withColumn("seed", _keyed_hash(key, kind, col("stem"), lit(attempt)))
        .withColumn("drawn", _randomise_chars(col("stem"), col("seed")))
        .withColumn("card", expr("left(entity, 1) || substr(drawn, 3)"))
        .selectExpr(
            "kind",
            "entity",
            f"""CASE kind WHEN 'ip' THEN array_join(CAST({octets} AS array<string>), '.')
                WHEN 'card' THEN card || pmod(-{luhn_sum}, 10)
                WHEN 'iban' THEN left(entity, 2) || lpad(98 - {iban_remainder}, 2, '0') || substr(drawn, 5)
                WHEN 'mac' THEN left(seed, length(entity))
                WHEN 'ipv6' THEN array_join(transform(split(entity, ''), (character, at) ->
                    if(at < 4 OR character = ':', character, substr(seed, at, 1))), '')
                ELSE drawn || kept_end END AS surrogate""",
        )
    )


def _build_name_permutation(names: NamePools, key: str) -> dict[str, str]:
    """Build a keyed cyclic permutation of each pool, so the mapping is one-to-one and no name maps to itself."""
    permutation = {}
    for pool in names.values():
        lowercase_names = {name.lower() for name in pool}
        shuffled = sorted(
            lowercase_names,
            key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256"),
        )
        if len(shuffled) < 2 or not permutation.keys().isdisjoint(shuffled):
            raise ValueError(
                "Each pool needs two names or more, and no name may be in two pools"
            )
        permutation |= dict(zip(shuffled, shuffled[1:] + shuffled[:1], strict=True))
    return permutation


def assign_surrogates(
    mentions: DataFrame,
    key: str,
    names: NamePools = GIVEN_NAMES,
    max_draws: int = MAX_ATTEMPTS,
) -> DataFrame:
    """Return ``kind``, ``entity`` and ``surrogate`` for each distinct entity.

    A candidate is rejected if it collides with a real entity in the corpus, a name in the pools or an assigned
    surrogate. If several entities get the same candidate, the one that sorts first keeps it and the rest retry.
    An entity still unassigned after ``max_draws`` attempts falls back to a keyed tag such as ``[ip-1f...]``,
    so surrogates are always unique.
    """
    entities = materialize(mentions.select("kind", "entity").distinct())
    name_map = _build_name_permutation(names, key)
    name_pairs = mentions.sparkSession.range(1).select(
        inline(arrays_zip(lit([*name_map]), lit([*name_map.values()])))
    )
    name_surrogates = name_pairs.toDF("entity", "surrogate").selectExpr(
        "'given_name' AS kind", "*"
    )
    assigned = [name_surrogates]
    pending = entities.join(name_surrogates, ["kind", "entity"], "left_anti")
    for attempt in range(max_draws):
        reserved = reduce(
            DataFrame.union,
            (df.select("surrogate") for df in assigned),
            entities.select("entity"),
        )
        candidates = _propose_surrogates(pending, key, attempt).unionByName(
            reserved.toDF("surrogate"), allowMissingColumns=True
        )
        # Reserved values have a null entity, which sorts first and so blocks any colliding candidate.
        resolved = candidates.groupBy("surrogate").agg(
            F.min(struct("kind", "entity")).alias("winner")
        )
        assigned.append(
            materialize(
                resolved.select("winner.*", "surrogate").filter("entity IS NOT NULL")
            )
        )
        pending = materialize(
            pending.join(assigned[-1], ["kind", "entity"], "left_anti")
        )
        if pending.isEmpty():
            break
    fallback_tag = format_string(
        "[%s-%.32s]", "kind", _keyed_hash(key, col("kind"), col("entity"))
    )
    return reduce(
        DataFrame.unionByName, assigned, pending.withColumn("surrogate", fallback_tag)
    )


def _match_mention_format() -> Column:
    """Format the surrogate to match the mention's letter case and separators."""
    remaining_chars = (
        "length(regexp_replace(substr(mention, at + 1), '[^0-9A-Za-z]', ''))"
    )
    with_separators = f"""array_join(transform(split(mention, ''), (character, at) ->
        if(character RLIKE '[0-9A-Za-z]' AND {remaining_chars} <= length(surrogate),
           substr(if(mention = lower(mention), surrogate, upper(surrogate)), -{remaining_chars}, 1), character)
    ), '')"""
    return expr(f"""CASE WHEN startswith(surrogate, '[') THEN surrogate
        WHEN kind IN ('card', 'ssn', 'phone', 'iban', 'mac') THEN {with_separators}
        WHEN mention = lower(mention) THEN surrogate
        WHEN mention = upper(mention) THEN upper(surrogate)
        WHEN left(mention, 1) != left(entity, 1) THEN upper(left(surrogate, 1)) || substr(surrogate, 2)
        ELSE surrogate END""")


def _extract_mentions(pii_docs: DataFrame, names: NamePools) -> DataFrame:
    """Return one row per mention, with its document's ``row`` id, index ``at``, preceding ``gap`` length and entity."""
    mention_structs = "transform(mentions, (mention, at) -> struct(at, mention, length(gaps[at]) AS gap))"
    return (
        pii_docs.selectExpr("row", f"inline({mention_structs})")
        .withColumn("kind", classify_mention(col("mention"), names))
        .withColumn("entity", normalise_mention(col("mention"), col("kind")))
    )


def _build_replacements(mentions: DataFrame, surrogates: DataFrame) -> DataFrame:
    """Collect the replacements for each ``row`` into ``made``, in mention order, each with its ``new`` text and ``span``."""
    end_offset = F.sum(col("gap") + length("new")).over(
        Window.partitionBy("row").orderBy("at")
    )
    return (
        mentions.join(surrogates, ["kind", "entity"])
        .select("row", "at", "gap", "kind", _match_mention_format().alias("new"))
        .withColumn("end", end_offset)
        .withColumn("span", expr("struct(kind, end - length(new) AS start, end)"))
        .groupBy("row")
        .agg(expr("sort_array(collect_list(struct(at, new, span))) AS made"))
    )


def replace_personal_data(
    docs: DataFrame,
    key: str,
    names: NamePools = GIVEN_NAMES,
    max_draws: int = MAX_ATTEMPTS,
) -> DataFrame:
    """Replace PII in ``text`` and add ``entities``: the kind and code-point span of each surrogate in the new text.

    Texts without PII, including nulls, are unchanged and have no entities. No id column is required, and
    duplicate rows are rewritten identically. The result is deterministic for a given key and corpus.
    """
    if not key:
        raise ValueError("Surrogates need a key")

    def replace_mentions(df: DataFrame) -> DataFrame:
        has_pii = contains_pii(whole_text(), names)
        pii_docs = split_at_mentions(df.filter(has_pii), whole_text(), names).drop(
            "text"
        )
        pii_docs = materialize(
            pii_docs.withColumn("row", monotonically_increasing_id())
        )
        mentions = materialize(_extract_mentions(pii_docs, names))
        surrogates = materialize_lookup(
            assign_surrogates(mentions, key, names, max_draws)
        )
        new_text = expr(
            "array_join(zip_with(gaps, made.new, (gap, new) -> gap || ifnull(new, '')), '')"
        )
        rewritten = pii_docs.join(_build_replacements(mentions, surrogates), "row")
        rewritten = rewritten.withColumns(
            {"text": new_text, "entities": col("made.span")}
        )
        unchanged = df.filter(~has_pii).withColumn(
            "entities", array().cast(_ENTITIES_TYPE)
        )
        return unchanged.unionByName(rewritten.select(*unchanged.columns))

    return apply_with_passthrough(docs, replace_mentions, added=["entities"])
