"""Rules for selecting a document's title and determining whether it qualifies for gold.

The rules use the output columns of :func:`grantlake.operators.documents.parse_documents`. There are two rule
sets. The language rules look up titles by language code and are used to build gold. The positional rules assume
the usual title order (German, English, French) and are retained, quirks included, for backward compatibility.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from grantlake.functions.dates import parse_compact_date

#: Filename of the placeholder row written for a corrupt archive.
ERROR_NAME = "Error"

#: Language code matchers by name, ordered from strictest to loosest.
LANGUAGE_MATCHERS = {
    "equals": F.equal_null,
    "endswith": F.endswith,
    "contains": F.contains,
}


def _null_to_false(condition: Column) -> Column:
    return F.coalesce(condition, F.lit(False))


def is_error_row() -> Column:
    """Return whether a bronze row is the placeholder for a corrupt archive."""
    return (F.col("filename") == ERROR_NAME) & F.col("xml_value").eqNullSafe("")


def has_english_abstract() -> Column:
    """Return whether any abstract's language is exactly ``en``. Never null."""
    return _null_to_false(F.array_contains("abstract_langs", "en"))


def has_title_in(language: str) -> Column:
    """Return whether any title's language is exactly ``language``. Never null."""
    return _null_to_false(F.array_contains("titles.lang", language))


def title_in(language: Column | str) -> Column:
    """Return the text of the first title whose language equals ``language``, a literal code or a column."""
    return F.get(F.filter("titles", lambda title: title["lang"] == language), 0)["text"]


def is_qualified() -> Column:
    """Return whether the document has an English abstract and an English title. Never null."""
    return has_english_abstract() & has_title_in("en")


def is_data_quality() -> Column:
    """Return whether the document has an English abstract and a French title. Never null."""
    return has_english_abstract() & has_title_in("fr")


def publication_year() -> Column:
    """Return the year of the grant date, or null if the date is missing or invalid."""
    return F.year(parse_compact_date("grant_date"))


def _select_title_by_position(second_title_field: str) -> Column:
    any_lang_contains_en = F.exists(
        "titles", lambda title: title["lang"].contains("en")
    )
    return F.when(
        any_lang_contains_en, F.get("titles", 1)[second_title_field]
    ).otherwise(F.get("titles", 0)["text"])


def positional_title() -> Column:
    """Return the second title's text if any title's language contains ``en``, else the first title's text."""
    return _select_title_by_position("text")


def positional_marker() -> Column:
    """Return the second title's language if any title's language contains ``en``, else the first title's text."""
    return _select_title_by_position("lang")


def is_positionally_qualified() -> Column:
    """Return whether there is an English abstract and the positional marker contains ``en``. Never null.

    The marker can be a title's text, so a document with only a German title such as "Verfahren" also passes.
    """
    return has_english_abstract() & _null_to_false(positional_marker().contains("en"))


def language_match(code: Column | str, language: str) -> Column:
    """Return the name of the strictest ``LANGUAGE_MATCHERS`` entry that matches ``code`` to ``language``, or null."""
    return F.coalesce(
        *(
            F.when(matcher(code, F.lit(language)), name)
            for name, matcher in LANGUAGE_MATCHERS.items()
        )
    )


def means_english(code: Column) -> Column:
    """Return whether any subtag is ``en`` or ``eng`` (case-insensitive), as in ``EN``, ``en-GB`` or ``mt-en``."""
    return code.rlike(r"(?i)(\A|[-_])eng?([-_]|\z)")
