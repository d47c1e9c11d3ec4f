"""Data quality reports on bronze rows: parse failures, qualification counts and rejection reasons."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlake.core.scratch import materialize
from grantlake.functions import rules
from grantlake.functions.dates import parse_compact_date
from grantlake.functions.paths import region
from grantlake.operators.current import current_documents
from grantlake.operators.documents import (
    PATENT_ROOT,
    RULE_FIELDS,
    parse_documents,
    well_formed_documents,
    with_language_rules,
    with_positional_rules,
)

#: Field validation rules that silver relies on, each mapped to the SQL condition that flags a violation.
FIELD_RULES = {
    "no_doc_number": "doc_number IS NULL",
    "no_title": "size(titles) = 0",
    "empty_title": "exists(titles, t -> t.text IS NULL)",
    "title_without_lang": "exists(titles, t -> t.lang IS NULL)",
    "repeated_title_lang": "size(array_compact(titles.lang)) > size(array_distinct(array_compact(titles.lang)))",
    "no_abstract": "size(abstract) = 0",
    "empty_abstract": "exists(abstract, a -> forall(a.p, paragraph -> paragraph IS NULL))",
    "bad_grant_date": "grant_date IS NOT NULL AND granted_on IS NULL",
    "grant_before_filing": "granted_on < filed_on",
}


def with_rejection_reason(bronze: DataFrame) -> DataFrame:
    """Add a ``reason`` column explaining why a row cannot be parsed as a patent document; null if it can."""
    reason = (
        F.when(rules.is_error_row(), "archive_error")
        .when(F.isnull("xml_value"), "null_xml")
        .when(~F.col("xml_value").rlike(r"[^ \t\r\n]"), "empty")
        .when(~F.col("is_well_formed"), "malformed")
        .when(F.col("root") != PATENT_ROOT, "foreign_root")
    )
    return parse_documents(bronze, "root").select(
        *bronze.columns, reason.alias("reason")
    )


def positional_rejects(bronze: DataFrame) -> DataFrame:
    """Return the rows rejected by the positional rules, each with the first applicable reason."""
    reason = (
        F.when(~F.col("is_well_formed"), "not_parsed")
        .when(~rules.has_english_abstract(), "no_english_abstract")
        .when(F.isnull("is_title_en"), "no_marker")
        .otherwise("marker_not_english")
    )
    return (
        with_positional_rules(parse_documents(bronze, "titles", "abstract_langs"))
        .filter("NOT is_qualified")
        .select("file_path", "filename", "title", "is_title_en", reason.alias("reason"))
    )


def rule_disagreements(bronze: DataFrame) -> DataFrame:
    """Return the documents where the positional and language rules disagree on title or qualification."""
    return (
        well_formed_documents(bronze, "titles", "abstract_langs")
        .select(
            "file_path",
            "filename",
            rules.positional_title().alias("positional_title"),
            rules.title_in("en").alias("language_title"),
            rules.is_positionally_qualified().alias("positional_qualified"),
            rules.is_qualified().alias("language_qualified"),
        )
        .filter(
            "positional_title IS DISTINCT FROM language_title OR positional_qualified <> language_qualified"
        )
    )


def broken_field_rules(bronze: DataFrame) -> DataFrame:
    """Return one row per document and violated rule in ``FIELD_RULES``."""
    violations = F.array(
        *(F.when(F.expr(condition), rule) for rule, condition in FIELD_RULES.items())
    )
    return (
        well_formed_documents(
            bronze, "doc_number", "titles", "abstract", "grant_date", "filing_date"
        )
        .withColumns(
            {
                "granted_on": parse_compact_date("grant_date"),
                "filed_on": parse_compact_date("filing_date"),
            }
        )
        .select("file_path", "filename", F.explode(violations).alias("rule"))
        .filter("rule IS NOT NULL")
    )


def language_sequences(bronze: DataFrame) -> DataFrame:
    """Count rows and documents per combination of title and abstract language sequences."""
    counts = materialize(
        well_formed_documents(bronze, "titles", "abstract_langs")
        .groupBy(
            F.array_join("titles.lang", ",", "?").alias("title_langs"),
            F.array_join("abstract_langs", ",", "?").alias("abstract_langs"),
        )
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("filename").alias("n_documents"),
        )
    )
    return counts.withColumn(
        "share", F.col("n_rows") / counts.agg(F.sum("n_rows")).scalar()
    )


def qualification_funnel(bronze: DataFrame) -> DataFrame:
    """Count the rows per archive that pass each stage, from raw row to qualified document with a publication year."""
    return (
        with_language_rules(
            parse_documents(
                bronze.withColumn("is_member", ~rules.is_error_row()), *RULE_FIELDS
            )
        )
        .groupBy("file_path")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if("is_member").alias("n_members"),
            F.count_if("is_well_formed").alias("n_well_formed"),
            F.count_if(rules.has_english_abstract()).alias("n_english_abstract"),
            F.count_if("is_qualified").alias("n_qualified"),
            F.count_if(F.col("is_qualified") & F.isnotnull("publication_year")).alias(
                "n_dated"
            ),
        )
        .withColumn("qualified_share", F.col("n_qualified") / F.col("n_rows"))
    )


def qualified_counts(bronze: DataFrame) -> DataFrame:
    """Count current and qualified documents by region and publication year, with all subtotals."""
    grouping_levels = F.lit(["region_year", "region", "year", "total"])
    return (
        with_language_rules(current_documents(bronze, *RULE_FIELDS))
        .withColumn("region", region("filename"))
        .cube("region", "publication_year")
        .agg(
            F.get(grouping_levels, F.grouping_id().cast("int")).alias("level"),
            F.count("*").alias("n_documents"),
            F.count_if("is_qualified").alias("n_qualified"),
        )
        .select("level", "region", "publication_year", "n_documents", "n_qualified")
        .withColumn("qualified_share", F.col("n_qualified") / F.col("n_documents"))
    )


def miscoded_english(bronze: DataFrame) -> DataFrame:
    """Return the current documents excluded from gold only because they use an English code other than ``en``.

    Includes the language codes of the first English title and abstract so they can be reported to the supplier.
    """
    english_title = F.get(
        F.filter("titles", lambda title: rules.means_english(title["lang"])), 0
    )
    return (
        current_documents(bronze, "titles", "abstract_langs")
        .filter(~rules.is_qualified())
        .select(
            "filename",
            "file_path",
            english_title["lang"].alias("title_lang"),
            F.get(F.filter("abstract_langs", rules.means_english), 0).alias(
                "abstract_lang"
            ),
            english_title["text"].alias("title"),
        )
        .dropna(subset=["title_lang", "abstract_lang"])
    )
