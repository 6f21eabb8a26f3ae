"""Identify the language of web pages by Bayesian fusion of four kinds of evidence.

    posterior  ~  P(text | language) x P(declared language | language) x P(language | suffix, domain, host)

The text likelihood is naive Bayes over byte trigrams, trained on labelled documents. The reliability of a
declared language is estimated from the pages themselves. Priors are smoothed hierarchically: host towards
domain, domain towards suffix, and suffix towards the global prior and, for a country code, that country's
language. Each level excludes the votes of the level below it, so no page contributes to its own prior.

The HTML is read once and never shuffled. Priors are computed from sums, which allow map-side aggregation.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    exp,
    expr,
    greatest,
    lit,
    log,
    struct,
    substring_index,
    transform,
    when,
    zip_with,
)

from peerlift.llm.batches import (
    with_batch_columns,
    to_list_array,
    segment_sums,
    broadcast_model,
    slices,
)
from peerlift.llm.columns import columns_except, bind_once, whole_text
from peerlift.llm.web_pages import (
    extract_declared_language,
    extract_visible_text,
    with_url_parts,
)
from peerlift.llm.words import byte_trigrams, normalise_text
from peerlift.session import broadcast_if_small
from peerlift.sources.scratch import materialize

UNDETERMINED = "und"

# The primary language of selected country-code top-level domains.
COUNTRY_LANGUAGES = {
    "ar": "es",
    "at": "de",
    "au": "en",
    "br": "pt",
    "cl": "es",
    "cn": "zh",
    "cz": "cs",
    "de": "de",
    "dk": "da",
    "es": "es",
    "fi": "fi",
    "fr": "fr",
    "gr": "el",
    "hu": "hu",
    "ie": "en",
    "it": "it",
    "jp": "ja",
    "kr": "ko",
    "mx": "es",
    "nl": "nl",
    "no": "no",
    "nz": "en",
    "pl": "pl",
    "pt": "pt",
    "ro": "ro",
    "ru": "ru",
    "se": "sv",
    "tr": "tr",
    "tw": "zh",
    "ua": "uk",
    "uk": "en",
    "us": "en",
    "vn": "vi",
}

_MAX_FEATURES, _MAX_CELLS = 1 << 16, 1 << 22
_SMOOTHING_MASS = 0.01
# Each byte is in three trigrams, so unweighted likelihoods would count the same evidence three times.
_TEXT_WEIGHT = 1 / 3
# Strength of the group and declaration priors, as a pseudo-count of pages.
_PRIOR_PAGES = 5.0
_COUNTRY_SHARE, _DECLARED_SHARE = 0.7, 0.9
_RESULT_COLUMNS = (
    "language",
    "confidence",
    "text_language",
    "declared_language",
    "host",
)


@dataclass(frozen=True)
class TextModel:
    """Log probabilities of hashed trigrams, one row per language. The model size has a fixed upper bound."""

    languages: list[str]
    log_probabilities: np.ndarray

    def __call__(self, texts: pa.Array) -> list:
        """Return, for each text, whether it has any trigrams and its log likelihood in each language."""
        features, offsets = _trigram_features(texts, self.log_probabilities.shape[1])
        scores = np.column_stack(
            [segment_sums(row[features], offsets) for row in self.log_probabilities]
        )
        log_likelihoods = to_list_array(
            _TEXT_WEIGHT * scores.ravel(), np.arange(len(offsets)) * len(self.languages)
        )
        return [np.diff(offsets) > 0, log_likelihoods]


def _trigram_features(
    texts: pa.Array, n_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of trigrams whose middle byte is a letter, and each text's offsets into them."""
    codes, offsets = byte_trigrams(normalise_text(pc.utf8_lower(texts)))
    letter_indices = np.flatnonzero(codes & 0xFF00 >= ord("a") << 8)
    return ((codes[letter_indices] * np.uint32(0x9E3779B1)) >> 16) * np.uint32(
        n_features
    ) >> 16, np.searchsorted(letter_indices, offsets)


def train_text_model(docs: DataFrame) -> TextModel:
    """Train on trigram counts per ``lang``. Unlabelled rows are skipped; with no labels, the model predicts ``und``."""
    labelled = docs.filter("lang IS NOT NULL").select(
        "lang", whole_text().alias("text")
    )
    languages = sorted(
        row.lang for row in labelled.select("lang").distinct().collect()
    ) or [UNDETERMINED]
    n_features = min(_MAX_FEATURES, _MAX_CELLS // len(languages))

    def count_partition_trigrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(languages) * n_features, np.int64)
        for chunk in (
            batch[rows] for batch in batches for rows in slices(batch["text"])
        ):
            features, offsets = _trigram_features(chunk["text"], n_features)
            language_offsets = (
                pc.index_in(chunk["lang"], pa.array(languages))
                .to_numpy()
                .astype(np.int64)
                * n_features
            )
            totals += np.bincount(
                np.repeat(language_offsets, np.diff(offsets)) + features,
                minlength=len(totals),
            )
        yield pa.record_batch({"cell": np.flatnonzero(totals), "n": totals[totals > 0]})

    cells = (
        labelled.mapInArrow(count_partition_trigrams, "cell long, n long")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.full((len(languages), n_features), 1 / n_features)
    counts.ravel()[cells["cell"].to_numpy()] += cells["n"].to_numpy()
    frequencies = counts / counts.sum(axis=1, keepdims=True)
    # Smoothing with the cross-language mean and a uniform distribution limits the impact of a foreign or unseen trigram.
    smoothed = (1 - 2 * _SMOOTHING_MASS) * frequencies + _SMOOTHING_MASS * (
        frequencies.mean(axis=0) + 1 / n_features
    )
    return TextModel(languages, np.log(smoothed).astype(np.float32))


def identify_languages(pages: DataFrame, model: TextModel) -> DataFrame:
    """Replace ``html`` with ``language``, ``confidence``, ``text_language``, ``declared_language`` and ``host``.

    Missing evidence is skipped: a null ``url`` falls back to the global prior, and a declared language unknown
    to the model is ignored. A page without text has a null ``text_language`` and is classified from the
    remaining evidence. Ties are broken alphabetically. Duplicate rows are each counted and each get a result.
    """
    n_languages = len(model.languages)
    scorer = broadcast_model(pages.sparkSession, model)
    parsed = pages.select(
        struct(*columns_except(pages, ["html", *_RESULT_COLUMNS])).alias("page"),
        "url",
        extract_visible_text(whole_text("html")).alias("text"),
        extract_declared_language(whole_text("html")).alias("declared_language"),
    )
    scored = with_batch_columns(
        parsed,
        "has_text boolean, by_text array<double>",
        lambda texts: scorer.value(texts),
    )
    evidence = materialize(with_url_parts(scored.drop("text")).drop("url"))

    declaration_likelihoods = _declaration_likelihoods(evidence, model.languages)
    page_votes = (
        evidence.join(broadcast(declaration_likelihoods), "declared_language", "left")
        .withColumn(
            "local",
            coalesce(_vector_add(col("by_text"), col("by_declaration")), "by_text"),
        )
        .withColumn(
            "vote",
            _vector_scale(
                _softmax(col("local")),
                expr("int(has_text OR by_declaration IS NOT NULL)"),
            ),
        )
    )
    host_priors, global_prior = _host_priors(page_votes, model.languages)
    leave_one_out_votes = coalesce(
        _vector_subtract_clipped(col("votes"), col("vote")),
        _vector_literal(np.zeros(n_languages)),
    )
    prior = _vector_add(
        leave_one_out_votes,
        _vector_scale(coalesce("inherited", global_prior), _PRIOR_PAGES),
    )
    posteriors = page_votes.join(host_priors, "host", "left").withColumn(
        "posterior",
        _softmax(
            _vector_add(col("local"), transform(prior, lambda weight: log(weight)))
        ),
    )

    def argmax_language(scores_column: str) -> Column:
        return lit(model.languages)[
            array_position(scores_column, array_max(scores_column)) - 1
        ]

    return posteriors.select(
        "page.*",
        argmax_language("posterior").alias("language"),
        array_max("posterior").alias("confidence"),
        when(col("has_text"), argmax_language("by_text")).alias("text_language"),
        "declared_language",
        "host",
    )


def _declaration_likelihoods(evidence: DataFrame, languages: list[str]) -> DataFrame:
    """Estimate log P(declared language | language) for each pair of known languages from the text scores."""
    n_languages = len(languages)
    declared_pages = evidence.filter(
        col("has_text") & col("declared_language").isin(languages)
    )
    observed_votes = (
        declared_pages.withColumn("vote", _softmax(col("by_text")))
        .groupBy("declared_language")
        .agg(_vector_sum("vote", n_languages))
    )
    counts = _PRIOR_PAGES * (
        _DECLARED_SHARE * np.eye(n_languages) + (1 - _DECLARED_SHARE) / n_languages
    )
    for declared, votes in observed_votes.collect():
        counts[languages.index(declared)] += votes
    table = pa.table(
        {
            "declared_language": languages,
            "by_declaration": np.log(counts / counts.sum(axis=0)).tolist(),
        }
    )
    return evidence.sparkSession.createDataFrame(table)


def _host_priors(
    page_votes: DataFrame, languages: list[str]
) -> tuple[DataFrame, Column]:
    """Return a DataFrame of ``votes`` and the ``inherited`` prior per ``host``, along with the global prior."""
    n_languages = len(languages)

    def materialize_for_join(df: DataFrame) -> DataFrame:
        df = materialize(df)
        return broadcast_if_small(df, df.count() * n_languages)

    hosts = materialize(
        page_votes.groupBy("suffix", "domain", "host").agg(
            _vector_sum("vote", n_languages).alias("votes")
        )
    )
    totals = (
        np.array(
            [
                votes or 0
                for votes in hosts.select(_vector_sum("votes", n_languages)).first()[0]
            ]
        )
        + _PRIOR_PAGES
    )
    global_prior = totals / totals.sum()
    country_priors = [
        when(
            substring_index("suffix", ".", -1) == country,
            _vector_literal(
                (1 - _COUNTRY_SHARE) * global_prior
                + _COUNTRY_SHARE * np.equal(languages, language)
            ),
        )
        for country, language in COUNTRY_LANGUAGES.items()
        if language in languages
    ]
    domains = hosts.groupBy("domain").agg(
        _vector_sum("votes", n_languages).alias("domain_votes")
    )
    suffixes = hosts.groupBy("suffix").agg(
        _vector_sum("votes", n_languages).alias("suffix_votes")
    )
    priors = hosts.join(materialize_for_join(domains), "domain").join(
        materialize_for_join(suffixes), "suffix"
    )
    priors = priors.withColumn(
        "inherited", coalesce(*country_priors, _vector_literal(global_prior))
    )
    for parent, child in (("suffix_votes", "domain_votes"), ("domain_votes", "votes")):
        smoothed = _vector_add(
            _vector_subtract_clipped(col(parent), col(child)),
            _vector_scale(col("inherited"), _PRIOR_PAGES),
        )
        priors = priors.withColumn("inherited", _normalise(smoothed))
    return materialize_for_join(
        priors.select("host", "votes", "inherited")
    ), _vector_literal(global_prior)


def _vector_literal(values: np.ndarray) -> Column:
    return lit(values.astype(np.float64))


def _vector_sum(column: str, size: int) -> Column:
    return expr(f"array({', '.join(f'sum({column}[{i}])' for i in range(size))})")


def _vector_add(left: Column, right: Column) -> Column:
    return zip_with(left, right, lambda a, b: a + b)


def _vector_subtract_clipped(left: Column, right: Column) -> Column:
    return zip_with(left, right, lambda a, b: greatest(a - b, lit(0.0)))


def _vector_scale(vector: Column, factor: Column | float) -> Column:
    return transform(vector, lambda value: value * factor)


def _normalise(vector: Column) -> Column:
    def divide_by_sum(values: Column) -> Column:
        return bind_once(
            aggregate(values, lit(0.0), lambda acc, x: acc + x),
            lambda total: _vector_scale(values, 1 / total),
        )

    return bind_once(vector, divide_by_sum)


def _softmax(logits: Column) -> Column:
    def shifted_exp(values: Column) -> Column:
        return bind_once(
            array_max(values),
            lambda max_value: transform(values, lambda value: exp(value - max_value)),
        )

    return _normalise(bind_once(logits, shifted_exp))
