"""Parse the manually curated topic lists and match their entries to documents."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantlake.functions.dates import parse_compact_month
from grantlake.functions.paths import extract_listed_filename, region
from grantlake.operators.current import get_latest_qualified

#: Suffixes appended to a topic name to form the names of its positive (on-topic) and negative (off-topic) lists.
POSITIVE_SUFFIX = ".positive.txt"
NEGATIVE_SUFFIX = ".negative.txt"


def parse_list_lines(lines: DataFrame) -> DataFrame:
    """Add ``folder_name``, ``file_name``, and the ``region`` and ``date`` parsed from the file name's prefix."""
    path_cols = {
        "folder_name": F.substring_index("path", "/", 1),
        "file_name": extract_listed_filename("path"),
    }
    prefix_cols = {
        "region": region("file_name"),
        "date": parse_compact_month(F.substring("file_name", 3, 6)),
    }
    return lines.withColumns(path_cols).withColumns(prefix_cols)


def monthly_counts(lines: DataFrame) -> DataFrame:
    """Count the lines per month, and per month and region. Lines with a null date are grouped separately."""
    grouping_level = F.when(F.grouping("region") == 1, "date").otherwise("date_region")
    return (
        parse_list_lines(lines)
        .groupingSets([["date"], ["date", "region"]], "date", "region")
        .agg(grouping_level.alias("level"), F.count("*").alias("n"))
        .select("level", "date", "region", "n")
    )


def undated_lines(lines: DataFrame) -> DataFrame:
    """Return each list's distinct lines whose month cannot be parsed, with the reason and occurrence count."""
    reason = (
        F.when(F.col("path") == "", "blank")
        .when(F.isnull("file_name"), "no_folder")
        .when(F.length("file_name") < 8, "too_short")
        .when(F.substring("file_name", 3, 6).rlike("[^0-9]"), "not_digits")
        .otherwise("bad_month")
    )
    undated = parse_list_lines(lines).filter("date IS NULL")
    return undated.groupBy("list_name", "path", reason.alias("reason")).agg(
        F.count("*").alias("n_lines")
    )


def list_entries(lines: DataFrame) -> DataFrame:
    """Return the distinct ``list_name`` and ``filename`` pairs, skipping lines without a filename."""
    entries = lines.select(
        "list_name", extract_listed_filename("path").alias("filename")
    )
    return entries.filter("filename IS NOT NULL").distinct()


def positive_entries(lines: DataFrame) -> DataFrame:
    """Return the entries of the positive lists."""
    return list_entries(lines.filter(F.col("list_name").endswith(POSITIVE_SUFFIX)))


def with_topic(lists: DataFrame) -> DataFrame:
    """Derive ``topic`` and ``label`` (1 positive, 0 negative) from ``list_name``; both are null for other suffixes."""
    is_positive, is_negative = (
        F.col("list_name").endswith(suffix)
        for suffix in (POSITIVE_SUFFIX, NEGATIVE_SUFFIX)
    )
    suffix_length = F.when(is_positive, len(POSITIVE_SUFFIX)).when(
        is_negative, len(NEGATIVE_SUFFIX)
    )
    return lists.withColumns(
        {
            "topic": F.left("list_name", F.length("list_name") - suffix_length),
            "label": F.when(is_positive, 1).when(is_negative, 0),
        }
    )


def resolve_lists(lines: DataFrame, qualified: DataFrame) -> DataFrame:
    """Return the title, English abstract and year from the latest version of each list's qualified documents."""
    listed_documents = list_entries(lines).join(
        get_latest_qualified(qualified), "filename"
    )
    return listed_documents.select(
        "list_name", "filename", "title", "abstract", "publication_year"
    )


def list_coverage(
    lines: DataFrame, qualified: DataFrame, bronze: DataFrame
) -> DataFrame:
    """Count each list's files that are in silver, only in bronze or missing, and those also in the opposite list."""
    listed_files = with_topic(
        lines.withColumn(
            "filename", F.nullif(extract_listed_filename("path"), F.lit(""))
        )
        .groupBy("list_name", "filename")
        .agg(F.count("*").alias("n_lines"))
    )
    lake_files = (
        qualified.selectExpr("filename", "true AS in_silver")
        .unionByName(bronze.selectExpr("filename", "false AS in_silver"))
        .groupBy("filename")
        .agg(F.bool_or("in_silver").alias("in_silver"))
    )
    # Each window partition holds a file's rows from a topic's two lists, or its row from one list with no topic.
    conflict_window = Window.partitionBy(
        "filename", "topic", F.when(F.isnull("topic"), F.col("list_name"))
    )
    return (
        listed_files.join(lake_files, "filename", "left")
        .withColumn("is_conflict", F.count("filename").over(conflict_window) == 2)
        .groupBy("list_name")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            F.count("filename").alias("n_files"),
            F.count_if("in_silver").alias("n_in_silver"),
            F.count_if(~F.col("in_silver")).alias("n_bronze_only"),
            (F.count("filename") - F.count("in_silver")).alias("n_missing"),
            F.count_if("is_conflict").alias("n_conflicts"),
        )
    )


def yearly_shares(lines: DataFrame, qualified: DataFrame) -> DataFrame:
    """Return each positive list's document count per publication year and its share of that year's documents.

    Each document is counted once, under the latest year among its rows. Documents without a year are excluded.
    """
    dated = qualified.filter("publication_year IS NOT NULL")
    latest_years = dated.groupBy("filename").agg(
        F.max("publication_year").alias("publication_year")
    )
    return (
        latest_years.join(positive_entries(lines), "filename")
        .groupBy("list_name", "publication_year")
        .agg(F.count("*").alias("n_listed"))
        .join(
            latest_years.groupBy("publication_year").agg(
                F.count("*").alias("n_documents")
            ),
            "publication_year",
        )
        .selectExpr(
            "list_name",
            "publication_year",
            "n_listed",
            "n_documents",
            "n_listed / n_documents AS share",
        )
    )
