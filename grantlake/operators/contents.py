"""Flatten the titles, paragraphs, formulas and grant dates of bronze documents into tables.

Each function transforms bronze rows without a shuffle. Input rows are not deduplicated.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlake.functions import rules
from grantlake.functions.dates import parse_compact_date
from grantlake.operators.documents import (
    parse_documents,
    prefilter_by_element,
    well_formed_documents,
)

#: Placeholder for a missing English title.
FALLBACK_TITLE = "bad title"

_MEMBER_KEY_COLUMNS = ("file_path", "filename")
_TITLE_ATTRIBUTES = (
    "entry.lang",
    "entry.format AS title_format",
    "entry.id AS title_id",
)


def all_titles(bronze: DataFrame) -> DataFrame:
    """Return one row per title, with its zero-based position and attributes."""
    return (
        well_formed_documents(bronze, "titles")
        .select(*_MEMBER_KEY_COLUMNS, F.posexplode("titles").alias("position", "entry"))
        .selectExpr(
            *_MEMBER_KEY_COLUMNS, "position", *_TITLE_ATTRIBUTES, "entry.text AS title"
        )
    )


def titles_in_language(
    bronze: DataFrame, language: str = "en", loosest_test: str = "equals"
) -> DataFrame:
    """Return titles whose code matches ``language`` under ``loosest_test`` or a stricter rule, with the rule name."""
    matchers = list(rules.LANGUAGE_MATCHERS)
    if loosest_test not in matchers:
        raise ValueError(
            f"loosest_test must be one of {matchers}, not {loosest_test!r}"
        )
    return (
        all_titles(bronze)
        .select(
            *_MEMBER_KEY_COLUMNS,
            "lang",
            rules.language_match("lang", language).alias("lang_match"),
            "title",
        )
        .filter(F.col("lang_match").isin(matchers[: matchers.index(loosest_test) + 1]))
    )


def display_titles(bronze: DataFrame, fallback: str = FALLBACK_TITLE) -> DataFrame:
    """Return the English title, or ``fallback`` if it is missing, for every row including malformed ones."""
    title = rules.title_in("en")
    return parse_documents(bronze, "titles").select(
        *_MEMBER_KEY_COLUMNS,
        F.coalesce(title, F.lit(fallback)).alias("title"),
        title.isNull().alias("is_fallback"),
    )


def get_first_titles(bronze: DataFrame) -> DataFrame:
    """Return each document's first title in any language, or null if the document has no English abstract."""
    has_english_abstract = rules.has_english_abstract()
    first_title = F.when(has_english_abstract, F.get("titles", 0))
    return well_formed_documents(bronze, "titles", "abstract_langs").select(
        *_MEMBER_KEY_COLUMNS,
        has_english_abstract.alias("has_english_abstract"),
        first_title["text"].alias("title"),
        first_title["lang"].alias("title_lang"),
    )


def get_titles_at_position(bronze: DataFrame, position: int) -> DataFrame:
    """Return the title at zero-based ``position`` for each document that has one."""
    return (
        well_formed_documents(
            prefilter_by_element(bronze, "invention-title", position + 1), "titles"
        )
        .withColumn("entry", F.get("titles", position))
        .filter("entry IS NOT NULL")
        .selectExpr(
            *_MEMBER_KEY_COLUMNS,
            "size(titles) AS n_titles",
            "entry.text AS title",
            *_TITLE_ATTRIBUTES,
        )
    )


def heading_formulas(bronze: DataFrame) -> DataFrame:
    """Return one row per named formula in the description, with its heading index and position."""
    formulas_by_heading = F.expr(
        """
        transform(heading_formulas, (names, heading_no) ->
            transform(array_compact(names), name -> named_struct('heading_no', heading_no, 'name', name)))"""
    )
    return (
        well_formed_documents(prefilter_by_element(bronze, "maths"), "heading_formulas")
        .select(
            *_MEMBER_KEY_COLUMNS,
            F.posexplode(F.flatten(formulas_by_heading)).alias("position", "formula"),
        )
        .selectExpr(
            *_MEMBER_KEY_COLUMNS,
            "formula.heading_no",
            "position",
            "formula.name AS formula_title",
        )
    )


def all_paragraphs(bronze: DataFrame) -> DataFrame:
    """Return one row per abstract paragraph. An abstract without paragraphs yields one row with nulls."""
    return (
        well_formed_documents(bronze, "abstract")
        .select(
            *_MEMBER_KEY_COLUMNS, F.posexplode("abstract").alias("abstract_no", "entry")
        )
        .select(
            *_MEMBER_KEY_COLUMNS,
            "abstract_no",
            F.col("entry._lang").alias("lang"),
            F.posexplode_outer("entry.p").alias("paragraph_no", "paragraph"),
        )
    )


def checked_grant_dates(bronze: DataFrame) -> DataFrame:
    """Return each document's raw and parsed grant date, with a status of missing, invalid or valid."""
    status = (
        F.when(F.isnull("raw_date"), "missing")
        .when(F.isnull("grant_date"), "invalid")
        .otherwise("valid")
    )
    return (
        well_formed_documents(bronze, "grant_date")
        .withColumnRenamed("grant_date", "raw_date")
        .withColumn("grant_date", parse_compact_date("raw_date"))
        .withColumns({"status": status, "publication_year": F.year("grant_date")})
        .select(
            *_MEMBER_KEY_COLUMNS, "raw_date", "status", "grant_date", "publication_year"
        )
    )
