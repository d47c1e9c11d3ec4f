"""Column functions for tokenizing text and extracting English abstracts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Fallback language code for abstracts that do not specify a language.
UNDETERMINED = "und"

#: A word is a maximal run of Unicode letters or numbers.
WORD_PATTERN = r"[\p{L}\p{N}]++"


def words(text: Column | str) -> Column:
    """Lowercase the text and tokenize it into words, preserving their order."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0)


def english_paragraphs(abstracts: Column | str = "abstract") -> Column:
    """Return the non-null paragraphs of all ``en`` abstracts, in order. The array may be empty but is never null."""
    en_abstracts = F.filter(
        abstracts,
        lambda abstract: (abstract["_lang"] == "en") & abstract["p"].isNotNull(),
    )
    return F.coalesce(F.array_compact(F.flatten(en_abstracts["p"])), F.array())


def english_abstract(abstracts: Column | str = "abstract") -> Column:
    """Return the English paragraphs joined by a single space, or null if there are none."""
    paragraphs = english_paragraphs(abstracts)
    return F.when(F.size(paragraphs) > 0, F.array_join(paragraphs, " "))
