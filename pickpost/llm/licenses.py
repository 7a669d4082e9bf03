"""Licence detection by template matching, using the Dice coefficient over word bigrams.

A licence statement may be a whole text, a paragraph, a line or a sentence, so all of these are compared.
The scan is a single expression of built-in functions and requires no shuffle.
"""

import math
import re
from collections.abc import Sequence
from fractions import Fraction
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pickpost.functions.frames import constant_array
from pickpost.llm.license_templates import CATEGORIES, Template, standard_templates

# Templates are embedded in the query plan as literals. This limit fits all SPDX licence texts several times over.
MAX_TEMPLATE_BIGRAMS = 2_000_000

WORD_PATTERN = r"[\p{L}\p{N}]+"
NON_WORD_CHARS = r"[^\p{L}\p{N}\n]*+"
EMPTY_LINE = rf"\n{NON_WORD_CHARS}(?=\n)"
SENTENCE_END = r"[.!?]\s++(?=\p{Lu})"
NO_LIST_ITEM = rf"(?=\n{NON_WORD_CHARS}\p{{L}})"

# Split patterns for paragraphs with their numbered clauses, paragraphs, sentences, lines, and sentences within lines.
PASSAGE_BREAKS = (
    EMPTY_LINE + NO_LIST_ITEM,
    EMPTY_LINE,
    f"{SENTENCE_END}|{EMPTY_LINE}",
    r"\n",
    rf"{SENTENCE_END}|\n",
)

TEMPLATE_SCHEMA = (
    "struct<license: string, strictness: int, bigrams: array<string>, name: array<string>,"
    " fewest: int, most: int>"
)


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] | None = None, threshold: float = 0.8
) -> DataFrame:
    """Return each row's ``doc_id``, best-matching ``license`` and its ``dice`` score.

    Each passage matches its most similar template if the score reaches the threshold. ``licenses`` lists
    all matched licences, and ``category`` is the most restrictive of their categories. Ties go to the more
    restrictive licence, then to the name that sorts last. Matching ignores case, punctuation, whitespace
    and the licence/license spelling. Rows with no match, including null and empty texts, get an empty
    list and nulls in the other result columns.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    compiled, anchors = _compile_templates(
        standard_templates() if templates is None else templates, threshold
    )
    template_array = constant_array(compiled, TEMPLATE_SCHEMA)
    anchor_array = constant_array(sorted(anchors), "string")

    def find_best_match(bigrams: Column) -> Column:
        def score_template(template: Column) -> Column:
            overlap = F.size(F.array_intersect(bigrams, template.bigrams))
            dice = 2 * overlap / (F.size(bigrams) + F.size(template.bigrams))
            metadata = (
                template[field].alias(field) for field in ("strictness", "license")
            )
            return F.struct(dice.alias("dice"), *metadata)

        def is_candidate(template: Column) -> Column:
            name_matches = 2 * F.size(
                F.array_intersect(bigrams, template["name"])
            ) >= F.size(template["name"])
            return (
                F.size(bigrams).between(template.fewest, template.most) & name_matches
            )

        return F.array_max(
            F.transform(F.filter(template_array, is_candidate), score_template)
        )

    text = F.col("text")
    splits = (F.split(text, pattern) for pattern in PASSAGE_BREAKS)
    passages = F.array_distinct(F.concat(F.array(text), *splits))
    candidates = F.filter(
        F.transform(passages, _extract_words),
        lambda words: F.arrays_overlap(words, anchor_array),
    )
    best_matches = F.transform(
        F.transform(candidates, _distinct_bigrams), find_best_match
    )
    matches = F.filter(best_matches, lambda match: match.dice >= threshold)
    doc_matches = F.when(
        F.arrays_overlap(_extract_words(text), anchor_array), matches
    ).otherwise(F.array())
    categories = constant_array(list(CATEGORIES), "string")
    return docs.select("doc_id", doc_matches.alias("matches")).select(
        "doc_id",
        F.array_max("matches").license.alias("license"),
        F.array_max("matches").dice.alias("dice"),
        F.sort_array(F.array_distinct("matches.license")).alias("licenses"),
        F.get(categories, F.array_max("matches.strictness")).alias("category"),
    )


def _extract_words(text: Column) -> Column:
    return F.regexp_extract_all(
        F.replace(F.lower(text), F.lit("licence"), F.lit("license")),
        F.lit(WORD_PATTERN),
        0,
    )


def _extract_template_words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower().replace("licence", "license"))


def _distinct_bigrams(words: Column) -> Column:
    bigrams = F.transform(
        words, lambda word, i: F.concat(word, F.lit(" "), F.get(words, i + 1))
    )
    return F.array_distinct(F.array_compact(bigrams))


def _compile_templates(
    templates: Sequence[Template], threshold: float
) -> tuple[list[dict], set[str]]:
    """Return each template's bigrams and size bounds, plus anchor words for prefiltering passages.

    To match a template of n bigrams at threshold t, a passage must share at least n t / (2 - t) of them
    and have at most n (2 - t) / t in total. A template's longest words are added as anchors until too few
    anchor-free bigrams remain to reach that overlap, so every matching passage contains an anchor.
    """
    min_dice = Fraction(str(threshold))
    min_ratio = min_dice / (2 - min_dice)
    compiled = []
    anchors = set()
    for template in sorted(templates, key=lambda template: len(template.text)):
        words = _extract_template_words(template.text)
        bigrams = set(pairwise(words))
        if not bigrams:
            raise ValueError(
                f"a template of {template.license} has fewer than two words"
            )
        min_overlap = math.ceil(len(bigrams) * min_ratio)
        longest_first = iter(sorted(words, key=len, reverse=True))
        while sum(map(anchors.isdisjoint, bigrams)) >= min_overlap:
            anchors.add(next(longest_first))
        compiled.append(
            {
                "license": template.license,
                "strictness": CATEGORIES.index(template.category),
                "bigrams": sorted(map(" ".join, bigrams)),
                "name": sorted(
                    set(map(" ".join, pairwise(_extract_template_words(template.name))))
                ),
                "fewest": min_overlap,
                "most": math.floor(len(bigrams) / min_ratio),
            }
        )
    if sum(len(template["bigrams"]) for template in compiled) > MAX_TEMPLATE_BIGRAMS:
        raise ValueError(f"the templates hold more than {MAX_TEMPLATE_BIGRAMS} bigrams")
    return compiled, anchors
