"""Schema inference and drift detection for the XML in bronze."""

from pyspark.sql import DataFrame, SparkSession

from grantlake.jobs import silver
from grantlake.operators import layout, nested
from grantlake.sources.datasets import create_scratch_lake, read_bronze, read_dataset
from grantlake.storage.tables import RAW_DATA, XML_LAYOUT


def xml_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer and save one schema for all documents, parse bronze with it, and list its field paths."""
    lake = create_scratch_lake(spark, data_dir, RAW_DATA)
    silver.save_schema(lake)
    silver.parse_with_saved_schema(lake)
    return lake.read(XML_LAYOUT)


def silver_nested_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the fully parsed documents and query rare fields from a second session through a global temp view."""
    silver.nest(create_scratch_lake(spark, data_dir, RAW_DATA))
    return nested.summarise(
        spark.newSession().table(f"global_temp.{silver.NESTED_VIEW}")
    )


def xml_schema_sampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema from a deterministic 10% sample of the rows. Rare elements may be missed."""
    return layout.sample_layout(read_dataset(spark, data_dir, "raw_data"))


def xml_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect elements and attributes that were added or removed between delivery weeks."""
    return layout.layout_drift(read_bronze(spark, data_dir))
