"""Classifications, applicants, citations and priority claims of the current documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantlake.core.ranking import top_k_per_group
from grantlake.functions.dates import parse_compact_date
from grantlake.operators.current import current_documents


def subclasses() -> Column:
    """Return the distinct subclasses of a document's ``classifications`` in order, e.g. C72K for C72K 10/18."""
    return F.array_distinct(
        F.transform(
            F.array_compact("classifications"), lambda code: F.substring(code, 1, 4)
        )
    )


def applicant_names() -> Column:
    """Return a document's distinct ``applicants``, lowercased and with whitespace collapsed."""
    names = F.transform(
        F.array_compact("applicants"),
        lambda name: F.regexp_replace(F.lower(name), r"[ \t\r\n]+", " "),
    )
    return F.array_distinct(names)


def _to_item_structs(
    item_type: str, array_col: str, has_category: bool = False
) -> Column:
    def to_struct(entry: Column, position: Column) -> Column:
        value, category = (
            (entry["text"], entry["category"])
            if has_category
            else (entry, F.lit(None).cast("string"))
        )
        return F.struct(
            F.lit(item_type).alias("item_type"),
            position.alias("position"),
            value.alias("item_value"),
            category.alias("category"),
        )

    return F.transform(array_col, to_struct)


def bibliography_items(bronze: DataFrame) -> DataFrame:
    """Return one row per classification, applicant, citation and priority claim, indexed from 0 within each type."""
    items = F.concat(
        _to_item_structs("classification", "classifications"),
        _to_item_structs("applicant", "applicants"),
        _to_item_structs("citation", "citations", has_category=True),
        _to_item_structs("priority", "priority_claims"),
    )
    documents = current_documents(
        bronze, "classifications", "applicants", "citations", "priority_claims"
    )
    return documents.select("filename", F.inline(items))


def _granted_documents(bronze: DataFrame, *fields: str) -> DataFrame:
    return (
        current_documents(bronze, "grant_date", *fields)
        .withColumn("granted_on", parse_compact_date("grant_date"))
        .filter("granted_on IS NOT NULL")
        .withColumn("publication_year", F.year("granted_on"))
    )


def grants_per_subclass(bronze: DataFrame) -> DataFrame:
    """Return whole and fractional grant counts and the median days to grant, per subclass and year.

    The median is exact. It is computed from a histogram of durations in days, whose size is bounded by the date
    range regardless of how many grants a subclass has.
    """
    days = F.datediff("granted_on", parse_compact_date("filing_date"))
    duration_counts = (
        _granted_documents(bronze, "filing_date", "classifications")
        .select(
            "publication_year",
            F.when(days >= 0, days).alias("days"),
            subclasses().alias("subclasses"),
        )
        .withColumn("subclass", F.explode("subclasses"))
        .groupBy("subclass", "publication_year", "days")
        .agg(F.count("*").alias("n"), F.sum(1 / F.size("subclasses")).alias("fraction"))
    )
    return duration_counts.groupBy("subclass", "publication_year").agg(
        F.sum("n").alias("n_grants"),
        F.sum("fraction").alias("fractional_grants"),
        F.percentile("days", 0.5, F.col("n")).alias("median_days"),
    )


def top_applicants(bronze: DataFrame, k: int = 10) -> DataFrame:
    """Rank the top ``k`` applicants per year by grant count, normalizing case and whitespace in their names."""
    grants = (
        _granted_documents(bronze, "applicants")
        .withColumn("applicant", F.explode(applicant_names()))
        .groupBy("publication_year", "applicant")
        .agg(F.count("*").alias("n_grants"))
    )
    ranked = top_k_per_group(
        grants, ["publication_year"], [F.desc("n_grants"), "applicant"], k
    )
    return ranked.select("publication_year", "rank", "applicant", "n_grants")
