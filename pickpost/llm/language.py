"""Language identification for web pages using their text, markup and URL.

The posterior is the host prior times three likelihoods: the text under a byte-trigram model, the
language declared in the markup, and the top-level domain (TLD). All but the text likelihood are
estimated from the input pages by summing their text-based probabilities per group. As a result, a
default tag that a site builder adds to every page, regardless of language, carries little weight.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pickpost.functions.frames import aggregate, constant_array
from pickpost.llm.arrays.ragged import Ragged, ranges, split_text_batches
from pickpost.llm.arrays.words import between
from pickpost.operators.joins import lookup
from pickpost.storage.scratch import materialize

# The model stores one log probability per language and hashed trigram: 64 MiB at most.
TRIGRAM_BITS, MAX_LANGUAGES = 16, 256

# Smoothing: the fraction of each language's probability mass spread uniformly over all trigrams.
UNSEEN_SHARE = 0.01

# Letters per scored chunk, and the probability that a chunk is in an arbitrary language (e.g. an ad or quote).
STRETCH_LETTERS, STRAY_SHARE = 16, 0.3

# Prior pseudo-count. A group's observed votes outweigh its prior once it has more pages than this.
PRIOR_PAGES = 5

# Prior accuracy of the HTML lang attribute and of a country-code TLD.
TAG_TRUST, SUFFIX_TRUST = 0.9, 0.7

# TLDs of countries with one dominant language.
COUNTRY_SUFFIXES = {
    "de": ("at", "de", "li"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fr": ("fr", "mc", "sn"),
    "it": ("it",),
    "ja": ("jp",),
    "ko": ("kr",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "zh": ("cn", "tw"),
}

SCRIPT_STYLE_COMMENT_PATTERN = (
    r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)"
)
BOILERPLATE_PATTERN = r"(?is)<(nav|footer)\b.*?(?:</\1\s*>|(?=<(?:article|main)\b)|\z)"
MARKUP_PATTERN = r"<[^<>]*+>|&#?\w++;"
HTML_LANG_PATTERN = r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z]{2,3})(?![a-z])"""
HOST_PATTERN = r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#]*@)?([^/?#:\s]*[^/?#:\s.])"
DOMAIN_PATTERN = r"(?:^|\.)([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+))$"
SUFFIX_PATTERN = r"\.([a-z][^.]*)$"


@dataclass(frozen=True)
class TextModel:
    languages: list[str]
    log_chances: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame) -> "TextModel":
        """Fit the model from ``text`` trigram counts per ``lang``. Rows missing either add no counts."""
        labelled = docs.select("lang", "text").filter("lang != ''")
        partial_counts = labelled.mapInArrow(
            _count_trigrams, "lang string, trigram bigint, count bigint"
        )
        languages = sorted(
            row.lang
            for row in labelled.select("lang").distinct().take(MAX_LANGUAGES + 1)
        )
        if len(languages) > MAX_LANGUAGES:
            raise ValueError(
                f"a model can tell at most {MAX_LANGUAGES} languages apart"
            )
        totals = aggregate(
            partial_counts, ["lang", "trigram"], "sum(count) AS count"
        ).toArrow()
        counts = np.zeros((len(languages), 1 << TRIGRAM_BITS))
        lang_indices = pc.index_in(
            totals["lang"], pa.array(languages, pa.string())
        ).to_numpy()
        counts[lang_indices, totals["trigram"].to_numpy()] = totals["count"].to_numpy()
        frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        smoothed_probs = (1 - UNSEEN_SHARE) * frequencies + UNSEEN_SHARE / (
            1 << TRIGRAM_BITS
        )
        return cls(languages, np.log(smoothed_probs).astype(np.float32))

    def likelihoods(self, text: Column | str) -> Column:
        """Return a text's likelihood per language, normalized to sum to 1, or null if it has no letters.

        Any chunk may be in another language, so other signals can outweigh a short or mixed-language text.
        """
        log_probs = self.log_chances

        def score_batch(batch: pa.RecordBatch) -> pa.Array:
            trigrams = _hash_trigrams(batch["text"])
            chunk_counts = -(-trigrams.lengths // STRETCH_LETTERS)
            chunk_starts = trigrams.bounds[:-1].repeat(
                chunk_counts
            ) + STRETCH_LETTERS * ranges(0, chunk_counts)
            # Divide by 3 because each letter appears in three overlapping trigrams.
            log_scores = np.array(
                [
                    np.add.reduceat(row[trigrams.values], chunk_starts) / 3
                    for row in log_probs
                ]
            )
            log_scores = np.log(
                (1 - STRAY_SHARE) * _softmax(log_scores) + STRAY_SHARE / len(log_scores)
            )
            chunks = Ragged.of_lengths(chunk_starts, chunk_counts)
            probs = _softmax(
                np.array([chunks.sums(row, np.float64) for row in log_scores])
            )
            return pa.array(
                list(probs.T), pa.list_(pa.float64()), mask=chunk_counts == 0
            )

        def likelihoods(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                list(
                    map(
                        score_batch,
                        split_text_batches([pa.record_batch({"text": texts})]),
                    )
                )
            )

        return F.arrow_udf(likelihoods, "array<double>")(text)


def identify_languages(pages: DataFrame, model: TextModel) -> DataFrame:
    """Predict the ``language`` and its ``probability`` for each row of ``page_id, url, html``.

    ``text_language``, ``declared_language`` and ``host`` report the input signals and are null when
    missing. A page without letters is classified from the remaining signals, and a page with no signals
    falls back to the corpus prior. Each page is excluded from its own group statistics, but duplicate
    rows count towards each other's. Ties are broken alphabetically. An empty model yields null.
    """
    signals = _extract_language_signals(pages)
    languages = constant_array(model.languages, "string")
    if not model.languages:
        null_probs = F.lit(None).cast("array<double>")
        return _select_predictions(
            signals.withColumns({"votes": null_probs, "posterior": null_probs}),
            languages,
        )

    scored = materialize(
        signals.withColumn("votes", model.likelihoods("text")).drop("text")
    )
    vote_sums = F.array(
        *(
            F.coalesce(F.sum(F.col("votes")[i]), F.lit(0.0))
            for i in range(len(model.languages))
        )
    )
    corpus_counts = np.array(scored.agg(vote_sums).first()[0]) + 1
    corpus_prior = constant_array(
        (corpus_counts / corpus_counts.sum()).tolist(), "double"
    )
    enriched = scored
    for group_key in ("domain", "host", "declared", "suffix"):
        enriched = lookup(
            enriched,
            scored.groupBy(group_key).agg(vote_sums.alias(f"{group_key}_votes")),
            [group_key],
            "left",
        )

    def build_signal_prior(language: Column, weight: float) -> Column:
        one_hot = F.transform(languages, lambda name: (name == language).cast("double"))
        mixture = F.zip_with(
            one_hot,
            corpus_prior,
            lambda indicator, prob: weight * indicator + (1 - weight) * prob,
        )
        return F.when(F.array_contains(languages, language), mixture).otherwise(
            corpus_prior
        )

    posterior = _smoothed_group_prior(
        "host", _smoothed_group_prior("domain", corpus_prior)
    )
    for group_key, prior in (
        ("declared", build_signal_prior(F.col("declared"), TAG_TRUST)),
        (
            "suffix",
            build_signal_prior(_country_language(F.col("suffix")), SUFFIX_TRUST),
        ),
    ):
        likelihood = F.zip_with(
            _smoothed_group_prior(group_key, prior),
            corpus_prior,
            lambda conditional, marginal: conditional / marginal,
        )
        posterior = _multiply_elementwise(posterior, likelihood)
    posterior = _multiply_elementwise(
        posterior, F.coalesce("votes", F.array_repeat(F.lit(1.0), len(model.languages)))
    )
    return _select_predictions(enriched.withColumn("posterior", posterior), languages)


def _extract_language_signals(pages: DataFrame) -> DataFrame:
    text = F.col("html")
    for strip_pattern in (
        SCRIPT_STYLE_COMMENT_PATTERN,
        BOILERPLATE_PATTERN,
        MARKUP_PATTERN,
    ):
        text = F.regexp_replace(text, strip_pattern, " ")

    def extract_or_null(column: Column | str, pattern: str) -> Column:
        return F.nullif(F.lower(F.regexp_extract(column, pattern, 1)), F.lit(""))

    host = extract_or_null(F.lower("url"), HOST_PATTERN).alias("host")
    declared = extract_or_null("html", HTML_LANG_PATTERN).alias("declared")
    signals = pages.select("page_id", text.alias("text"), host, declared)
    return signals.withColumns(
        {
            "domain": extract_or_null("host", DOMAIN_PATTERN),
            "suffix": extract_or_null("host", SUFFIX_PATTERN),
        }
    )


def _country_language(suffix: Column) -> Column:
    pairs = [
        (country, language)
        for language, countries in COUNTRY_SUFFIXES.items()
        for country in countries
    ]
    return F.try_element_at(
        F.create_map(*(F.lit(code) for pair in pairs for code in pair)), suffix
    )


def _smoothed_group_prior(group_key: str, prior: Column) -> Column:
    """Return the leave-one-out language distribution of a page's group, smoothed towards ``prior``."""
    group_votes = F.col(f"{group_key}_votes")
    other_votes = F.zip_with(
        group_votes, "votes", lambda total, own: F.greatest(total - own, F.lit(0.0))
    )
    weights = F.zip_with(
        F.coalesce(other_votes, group_votes),
        prior,
        lambda observed, prob: observed + PRIOR_PAGES * prob,
    )
    return F.coalesce(_normalize_weights(weights), prior)


def _multiply_elementwise(left: Column, right: Column) -> Column:
    return F.zip_with(left, right, lambda a, b: a * b)


def _normalize_weights(weights: Column) -> Column:
    def divide_by(total: Column) -> Column:
        return F.transform(weights, lambda weight: weight / total)

    return F.aggregate(
        weights, F.lit(0.0), lambda total, weight: total + weight, divide_by
    )


def _select_predictions(df: DataFrame, languages: Column) -> DataFrame:
    def get_top_language(weights_col: str) -> Column:
        return F.get(
            languages,
            F.expr(f"int(array_position({weights_col}, array_max({weights_col}))) - 1"),
        )

    return df.select(
        "page_id",
        get_top_language("posterior").alias("language"),
        F.array_max(_normalize_weights(F.col("posterior"))).alias("probability"),
        get_top_language("votes").alias("text_language"),
        F.col("declared").alias("declared_language"),
        "host",
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=0))
    return exp_logits / exp_logits.sum(axis=0)


def _hash_trigrams(column: pa.Array) -> Ragged:
    """Hash the byte trigram centred on each letter byte, treating non-letters as spaces."""
    texts = Ragged.of_texts(pc.utf8_lower(column))
    is_letter = between(texts.values, "a", "z") | (texts.values > 127)
    letters = (texts.values * is_letter).astype(np.uint32)
    prev_bytes = np.roll(letters, 1)
    next_bytes = np.roll(letters, -1)
    prev_bytes[texts.firsts], next_bytes[texts.firsts - 1] = 0, 0
    hashes = (prev_bytes << 16 | letters << 8 | next_bytes) * np.uint32(
        0x9E3779B1
    ) >> 32 - TRIGRAM_BITS
    return Ragged.of_lengths(
        hashes[is_letter].astype(np.intp), texts.sums(is_letter, np.int32)
    )


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in split_text_batches(batches):
        for language in batch["lang"].unique().to_pylist():
            trigrams = _hash_trigrams(
                batch["text"].filter(pc.equal(batch["lang"], language))
            )
            totals[language] = totals.get(language, 0) + np.bincount(
                trigrams.values, None, 1 << TRIGRAM_BITS
            )
    for language, counts in totals.items():
        trigram_ids = np.flatnonzero(counts)
        yield pa.record_batch(
            [pa.repeat(language, len(trigram_ids)), trigram_ids, counts[trigram_ids]],
            ["lang", "trigram", "count"],
        )
