"""Data profiling: table dimensions, column statistics and skew across files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from grantlake.core.frames import union_all
from grantlake.core.scratch import materialize

_PROFILE_SCHEMA = (
    "database_name string, table_name string, column_name string, n_rows bigint, n_columns int, "
    "n_null bigint, n_empty bigint, n_distinct bigint, max_chars int"
)
_DIGEST_CHARS = 64


def _value_metrics(name: str, is_string: bool) -> Column:
    value = F.col("`" + name.replace("`", "``") + "`")
    text = value if is_string else F.lit(None).cast("string")
    # Hash long strings to avoid shuffling them. Unhashed strings are shorter than a digest, so cannot equal one.
    distinct_key = F.when(F.octet_length(text) < _DIGEST_CHARS, text).otherwise(
        F.sha2(text, 256)
    )
    return F.struct(
        F.lit(name).alias("column_name"),
        value.isNull().alias("is_null"),
        distinct_key.alias("identity"),
        F.length(text).alias("n_chars"),
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return table dimensions and null counts per column, plus empty count, cardinality and max length for strings."""
    string_cols = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    metrics = (
        df.select(
            F.inline(
                F.array(
                    *(_value_metrics(name, name in string_cols) for name in df.columns)
                )
            )
        )
        .groupBy("column_name")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if("is_null").alias("n_null"),
            F.count_if(F.col("n_chars") == 0).alias("n_empty"),
            F.count_distinct("identity").alias("n_distinct"),
            F.max("n_chars").alias("max_chars"),
        )
    )
    # An empty table produces no metrics, but its columns must still appear in the profile.
    columns = df.sparkSession.tvf.explode(F.lit(df.columns)).toDF("column_name")
    is_string = F.col("column_name").isin(string_cols)
    return columns.join(metrics, "column_name", "left").select(
        "column_name",
        F.zeroifnull("n_rows").alias("n_rows"),
        F.lit(len(df.columns)).alias("n_columns"),
        F.zeroifnull("n_null").alias("n_null"),
        F.when(is_string, F.zeroifnull("n_empty")).alias("n_empty"),
        F.when(is_string, F.zeroifnull("n_distinct")).alias("n_distinct"),
        "max_chars",
    )


def profile_catalog(
    spark: SparkSession, database_pattern: str = "l_*", table_pattern: str = "*"
) -> DataFrame:
    """Profile the catalog tables matching both patterns, where ``*`` is a wildcard and ``|`` is alternation."""
    profiles = [
        profile_columns(spark.table(f"{database.name}.{table.name}")).select(
            F.lit(database.name).alias("database_name"),
            F.lit(table.name).alias("table_name"),
            "*",
        )
        for database in spark.catalog.listDatabases(database_pattern)
        for table in spark.catalog.listTables(database.name, table_pattern)
        if not table.isTemporary
    ]
    return (
        union_all(profiles) if profiles else spark.createDataFrame([], _PROFILE_SCHEMA)
    )


def list_contents(bronze: DataFrame, qualified: DataFrame) -> DataFrame:
    """Union all bronze and qualified rows into a flat schema for comparing two data lakes."""
    paragraphs = F.array_compact(F.flatten(F.array_compact("abstract.p")))
    raw = bronze.select(
        F.lit("raw_data").alias("table_name"),
        "file_path",
        "filename",
        F.sha2("xml_value", 256).alias("xml_sha256"),
    )
    silver = qualified.select(
        F.lit("qualified_data").alias("table_name"),
        "file_path",
        "filename",
        "title",
        F.array_size("abstract").alias("n_abstracts"),
        F.when(F.size(paragraphs) > 0, F.array_join(paragraphs, " ")).alias(
            "abstract_text"
        ),
        "publication_year",
    )
    return union_all([raw, silver])


def file_number() -> Column:
    """Return the part number that Spark assigned to the row's file at write time."""
    return F.regexp_extract("_metadata.file_name", "^part-([0-9]+)", 1).try_cast("int")


def file_balance(bronze: DataFrame) -> DataFrame:
    """Return each bronze file's row count, archive count, XML bytes and XML size relative to the mean."""
    file_stats = materialize(
        bronze.groupBy(
            F.col("_metadata.file_path").alias("location"),
            file_number().alias("file_no"),
        ).agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("file_path").alias("n_archives"),
            F.zeroifnull(F.sum(F.octet_length("xml_value"))).alias("xml_bytes"),
        )
    )
    return file_stats.withColumn(
        "relative_load",
        F.try_divide("xml_bytes", file_stats.agg(F.avg("xml_bytes")).scalar()),
    )
