"""Detect licence notices by fuzzy matching against templates.

A notice may be a sentence, a line, a paragraph or a whole text, so each of these passages is normalised to a set
of word bigrams and compared with the templates using the Dice coefficient, ``2 |A and B| / (|A| + |B|)``. The
overlap is bounded by the smaller set, so a size filter prunes most templates before any intersection is computed.

The templates are literals in the query plan. The scan is one projection of built-in Spark functions, with no shuffle.
"""

import json
import re
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantlake.llm.frames import let, index_range, text_or_empty, with_struct_fields
from grantlake.llm.license_templates import PROPRIETARY, TEMPLATES

# Spelling variants mapped to their canonical form.
_SPELLING_VARIANTS = {"licence": "license"}
_PARAGRAPH_BREAK = r"\n\s*\n"
_SENTENCE_BREAK = r"[.!?] "
_TEMPLATES_TYPE = "array<struct<license: string, bigrams: array<string>>>"
_NO_MATCHES = "CAST(array() AS array<struct<distance: double, license: string>>)"


def _template_bigrams(template: str) -> list[str]:
    text = template.lower()
    for variant, canonical in _SPELLING_VARIANTS.items():
        text = text.replace(variant, canonical)
    return sorted({" ".join(pair) for pair in pairwise(re.findall(r"[^\W_]+", text))})


def _keywords(bigrams: list[str], min_dice: float) -> list[str]:
    """Select long words from enough of a template's bigrams that every match must contain at least one."""
    min_overlap = next(
        n for n in range(1, len(bigrams) + 1) if 2 * n / (n + len(bigrams)) >= min_dice
    )
    return sorted((max(bigram.split(), key=len) for bigram in bigrams), key=len)[
        min_overlap - 1 :
    ]


def _tokenize_passages(text: Column) -> Column:
    """Split a text into normalised words, nested by paragraph, line and sentence."""
    text = F.lower(text)
    for variant, canonical in _SPELLING_VARIANTS.items():
        text = F.replace(text, F.lit(variant), F.lit(canonical))

    def tokenize_line(line: Column) -> Column:
        word_pattern = F.lit(r"[\p{L}\p{N}]+")
        return F.transform(
            F.split(line, _SENTENCE_BREAK),
            lambda sentence: F.regexp_extract_all(sentence, word_pattern, 0),
        )

    return F.transform(
        F.split(text, _PARAGRAPH_BREAK),
        lambda paragraph: F.transform(F.split(paragraph, "\n"), tokenize_line),
    )


def _build_passages(paragraphs: Column) -> Column:
    """Return a word array for every sentence, and for every line, paragraph and text with more than one part."""

    def filter_multipart(passages: Column) -> Column:
        return F.filter(passages, lambda parts: F.size(parts) > 1)

    lines = F.flatten(paragraphs)
    return F.concat(
        F.flatten(lines),
        F.transform(filter_multipart(lines), lambda line: F.flatten(line)),
        F.transform(
            filter_multipart(paragraphs),
            lambda paragraph: F.flatten(F.flatten(paragraph)),
        ),
        F.transform(
            filter_multipart(F.array(paragraphs)),
            lambda text: F.flatten(F.flatten(F.flatten(text))),
        ),
    )


class _TemplateMatcher:
    """Builds the column expressions that match a passage against the templates."""

    def __init__(self, templates: Sequence[tuple[str, str]], min_dice: float) -> None:
        entries = [
            {"license": name, "bigrams": _template_bigrams(text)}
            for name, text in templates
        ]
        if not entries or not all(entry["bigrams"] for entry in entries):
            raise ValueError(
                "there must be templates, and each needs at least two words"
            )
        self._min_dice = min_dice
        self._templates = F.from_json(F.lit(json.dumps(entries)), _TEMPLATES_TYPE)
        self._vocabulary = sorted(
            {bigram for entry in entries for bigram in entry["bigrams"]}
        )
        self._keywords = sorted(
            {
                word
                for entry in entries
                for word in _keywords(entry["bigrams"], min_dice)
            }
        )

    def _reaches(
        self, n_shared: Column, passage_size: Column, template_size: Column
    ) -> Column:
        return (
            F.try_divide(2 * n_shared, passage_size + template_size) >= self._min_dice
        )

    def _compare(self, known_bigrams: Column, n_bigrams: Column) -> Column:
        """Score the templates that pass the size filter against the passage's in-vocabulary bigrams."""

        def is_candidate(template: Column) -> Column:
            size = F.size(template["bigrams"])
            return self._reaches(F.least(F.size(known_bigrams), size), n_bigrams, size)

        def score(template: Column) -> Column:
            n_shared = F.size(F.array_intersect(known_bigrams, template["bigrams"]))
            dice = 2 * n_shared / (n_bigrams + F.size(template["bigrams"]))
            return F.struct(
                (-dice).alias("distance"), template["license"].alias("license")
            )

        scored = F.transform(F.filter(self._templates, is_candidate), score)
        matches = F.filter(scored, lambda match: -match["distance"] >= self._min_dice)
        # Upper bound on the score: a template that consists of exactly the known bigrams.
        return F.when(
            self._reaches(F.size(known_bigrams), n_bigrams, F.size(known_bigrams)),
            matches,
        ).otherwise(F.expr(_NO_MATCHES))

    def may_match(self, words: Column) -> Column:
        """Check for a template keyword. This prefilter has no false negatives and skips bigrams for most texts."""
        return F.exists(words, lambda word: word.isin(self._keywords))

    def matches(self, words: Column) -> Column:
        """Return the templates a passage matches, as ``distance`` (the negated Dice coefficient) and ``license``."""
        pairs = F.transform(
            index_range(F.size(words) - 1),
            lambda i: F.concat(words[i], F.lit(" "), words[i + 1]),
        )
        return let(
            F.array_distinct(pairs),
            lambda bigrams: let(
                F.filter(bigrams, lambda bigram: bigram.isin(self._vocabulary)),
                lambda known_bigrams: self._compare(known_bigrams, F.size(bigrams)),
            ),
        )


def _summarize_matches(matches: Column) -> Column:
    """Return the best licence, its score and all matched licences. ``matches`` must be sorted best first."""
    non_proprietary = F.filter(matches, lambda match: match["license"] != PROPRIETARY)
    best_match = F.coalesce(F.get(non_proprietary, 0), F.get(matches, 0))
    return F.struct(
        best_match["license"].alias("license"),
        (-best_match["distance"]).alias("dice"),
        F.sort_array(F.array_distinct(matches["license"])).alias("licenses"),
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_dice: float = 0.8,
) -> DataFrame:
    """Add each document's best-matching ``license``, its ``dice`` score, and all detected ``licenses``.

    ``templates`` are (licence, text) pairs. A passage is assigned the licence of its closest template if the score is
    at least ``min_dice``; ties are broken by licence name. Case, punctuation and line wrapping are ignored.
    "All rights reserved." is included in ``licenses``, but is the ``license`` only if no other is detected.

    Texts without a notice, including null and empty texts, get nulls and an empty list. Each row is scanned in full
    and independently, regardless of its id. Other columns are preserved, and empty input returns an empty result.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must be above 0 and at most 1")
    matcher = _TemplateMatcher(templates, min_dice)
    passages = F.filter(
        let(_tokenize_passages(text_or_empty()), _build_passages), matcher.may_match
    )
    best_matches = F.transform(
        passages, lambda words: F.array_min(matcher.matches(words))
    )
    return with_struct_fields(
        docs, let(F.sort_array(F.array_compact(best_matches)), _summarize_matches)
    )
