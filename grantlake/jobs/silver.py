"""Jobs that build the silver tables from bronze XML. Every job is idempotent: a rerun replaces its earlier output."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlake.core.frames import narrow_scan, union_all
from grantlake.core.partitioning import skew_join, ensure_parallelism
from grantlake.core.scratch import materialize, scratch_space
from grantlake.operators import (
    bibliography,
    layout,
    nested,
    quality,
    sections,
    versions,
)
from grantlake.operators.current import with_tie_breaker
from grantlake.operators.documents import (
    FIELDS,
    RULE_FIELDS,
    parse_documents,
    with_language_rules,
    with_positional_rules,
)
from grantlake.storage import tables
from grantlake.storage.lake import Draft, Lake

#: Global temporary views registered by :func:`curate` and :func:`nest`.
PARSED_VIEW = "parsed_bronze"
NESTED_VIEW = "nested_documents"

#: The child table for each type of bibliographic item.
BIBLIOGRAPHY_TABLES = {
    "classification": tables.CLASSIFICATIONS,
    "applicant": tables.APPLICANTS,
    "citation": tables.CITATIONS,
    "priority": tables.PRIORITIES,
}


def _read_bronze(lake: Lake) -> DataFrame:
    return ensure_parallelism(lake.read(tables.RAW_DATA))


def screen(lake: Lake) -> None:
    """Split bronze into parseable patent documents and rejected rows, and reconcile the row counts."""
    bronze = lake.read(tables.RAW_DATA)
    routes = {
        tables.ACCEPTED_XML: F.isnull("reason"),
        tables.REJECTED_XML: F.isnotnull("reason"),
    }
    draft = lake.draft_split(
        quality.with_rejection_reason(ensure_parallelism(bronze)), routes
    )
    draft.require_row_count(bronze.count())
    draft.replace()


def parse(lake: Lake) -> None:
    """Write all declared fields of every bronze row so that reports do not have to reparse the XML.

    Raw XML is retained only where reports need it: for malformed rows, and as a tie-breaker for duplicate members.
    """
    raw_xml = F.when(
        F.col("is_well_formed"), F.nullif("tie_breaker", F.lit(""))
    ).otherwise(F.col("xml_value"))
    parsed = parse_documents(with_tie_breaker(_read_bronze(lake)), *FIELDS)
    lake.replace(
        tables.PARSED_DOCUMENTS,
        parsed.withColumn("xml_value", raw_xml).drop("tie_breaker"),
    )


def curate(lake: Lake) -> None:
    """Write every bronze row with its nested titles and abstracts and the results of the positional rules."""
    parsed = parse_documents(_read_bronze(lake), *RULE_FIELDS, "abstract")
    parsed.createOrReplaceGlobalTempView(PARSED_VIEW)
    curated = with_positional_rules(parsed).select(
        "file_path",
        "filename",
        "title",
        "is_title_en",
        "grant_date",
        "is_qualified",
        "titles",
        "abstract",
    )
    lake.replace(tables.CURATED_DATA, curated)


def draft_qualified(lake: Lake, bronze: DataFrame) -> Draft:
    """Parse bronze rows and stage them for the qualified, unqualified and quarantine tables."""
    is_qualified = F.col("is_qualified")
    is_well_formed = F.col("is_well_formed")
    # The three tables are written together, so null out the columns that a row's target table does not use.
    qualified_cols = {
        name: F.when(is_qualified, F.col(name))
        for name in ("title", "abstract", "publication_year")
    }
    parsed = (
        with_language_rules(parse_documents(bronze, *RULE_FIELDS, "abstract"))
        .withColumns(
            {**qualified_cols, "xml_value": F.when(~is_well_formed, F.col("xml_value"))}
        )
        .drop(*RULE_FIELDS)
    )
    routes = {
        tables.QUALIFIED_DATA: is_qualified,
        tables.UNQUALIFIED_DATA: is_well_formed,
        tables.PARSE_QUARANTINE: ~is_well_formed,
    }
    return lake.draft_split(parsed, routes)


def qualify(lake: Lake) -> None:
    """Split bronze into qualified, unqualified and quarantined rows, and reconcile the row counts."""
    bronze = lake.read(tables.RAW_DATA)
    draft = draft_qualified(lake, ensure_parallelism(bronze))
    draft.require_row_count(bronze.count())
    draft.replace()


def merge(lake: Lake, incoming: DataFrame, load_id: str | None = None) -> None:
    """Merge incoming bronze rows into the qualified table, reading and writing only the affected partitions.

    The partitions are staged next to the table and committed with a single rename, so an interruption loses no data.
    The merge is idempotent. If ``load_id`` is given, the changes from the first attempt are recorded for gold.
    """
    affected_partitions = lake.partitions_of(incoming)
    existing = lake.read_partitions(tables.QUALIFIED_DATA, affected_partitions)
    with scratch_space(lake.spark, "merge") as scratch:
        updates = materialize(
            versions.get_versions_to_merge(
                existing, versions.delivered_versions(incoming)
            ),
            scratch,
        )
        if load_id:
            lake.append(
                tables.QUALIFIED_CHANGES,
                versions.merge_changes(existing, updates),
                load_id,
            )
        lake.replace_partitions(
            tables.QUALIFIED_DATA,
            affected_partitions,
            versions.merge_versions(existing, updates),
        )


def drop_outdated(lake: Lake) -> None:
    """Remove superseded versions from the qualified table. Only bronze rows with duplicate filenames are parsed."""
    bronze = lake.read(tables.RAW_DATA)
    with scratch_space(lake.spark, "outdated") as scratch:
        duplicate_filenames = materialize(
            bronze.groupBy("filename").count().filter("count > 1").drop("count"),
            scratch,
        )
        merge(
            lake,
            materialize(skew_join(bronze, duplicate_filenames, "filename"), scratch),
        )


def take_in(lake: Lake, archives: DataFrame, load_id: str) -> None:
    """Incrementally update silver with all bronze rows whose ``file_path`` is listed in ``archives``.

    Unqualified and malformed rows are appended to their tables unless already present. Documents are then merged along
    with their versions from newer archives, qualified or not, so a late archive cannot restore a removed document.
    """
    bronze = lake.read(tables.RAW_DATA)
    with scratch_space(lake.spark, "take-in") as scratch:
        paths = materialize(archives.select("file_path").distinct(), scratch)
        incoming = materialize(
            skew_join(narrow_scan(bronze, paths, "file_path"), paths, "file_path"),
            scratch,
        )
        draft = draft_qualified(lake, ensure_parallelism(incoming))
        draft.require_row_count(incoming.count())
        join_keys = ["file_path", "filename"]
        for table in (tables.UNQUALIFIED_DATA, tables.PARSE_QUARANTINE):
            existing_keys = (
                narrow_scan(lake.read(table), paths, "file_path")
                .select(*join_keys)
                .distinct()
            )
            lake.append(
                table,
                skew_join(draft.read(table), existing_keys, join_keys, "left_anti"),
                load_id,
            )

        well_formed = union_all(
            draft.read(table)
            for table in (tables.QUALIFIED_DATA, tables.UNQUALIFIED_DATA)
        )
        filenames = materialize(well_formed.select("filename").distinct(), scratch)
        draft.discard()
        same_or_newer = bronze.filter(
            F.col("file_path") >= paths.agg(F.min("file_path")).first()[0]
        )
        merge(
            lake,
            ensure_parallelism(
                materialize(skew_join(same_or_newer, filenames, "filename"), scratch)
            ),
            load_id,
        )


def record_history(lake: Lake) -> None:
    """Write the version history of every document's English title, abstract and grant date."""
    lake.replace(tables.DOCUMENT_HISTORY, versions.version_history(_read_bronze(lake)))


def split_descriptions(lake: Lake) -> None:
    """Split each current document's description into sections and write them to the full-text table."""
    lake.replace(
        tables.DESCRIPTION_SECTIONS, sections.description_sections(_read_bronze(lake))
    )


def split_bibliography(lake: Lake) -> None:
    """Write the classification, applicant, citation and priority tables, parsing bronze only once."""
    routes = {
        table: F.col("item_type") == item_type
        for item_type, table in BIBLIOGRAPHY_TABLES.items()
    }
    lake.draft_split(
        bibliography.bibliography_items(_read_bronze(lake)), routes
    ).replace()


def read_bibliography(lake: Lake) -> DataFrame:
    """Return the union of the four ``BIBLIOGRAPHY_TABLES``, tagging each row with its ``item_type``."""
    dfs = (
        lake.read(table).withColumn("item_type", F.lit(kind))
        for kind, table in BIBLIOGRAPHY_TABLES.items()
    )
    return union_all(dfs).select(
        "filename", "item_type", "position", "item_value", "category"
    )


def save_schema(lake: Lake) -> None:
    """Infer the XML schema of all bronze documents and save it for later runs."""
    lake.replace(tables.XML_LAYOUT, layout.infer_layout(_read_bronze(lake)))


def parse_with_saved_schema(lake: Lake, with_numbers: bool = True) -> None:
    """Write bronze as fully nested rows, using the schema previously inferred by :func:`save_schema`.

    If ``with_numbers`` is false, all values remain strings, which preserves leading zeros.
    """
    schema = nested.layout_schema(lake.read(tables.XML_LAYOUT), with_numbers)
    lake.replace(
        tables.NESTED_DOCUMENTS, nested.parse_nested(_read_bronze(lake), schema)
    )


def register_nested_view(lake: Lake) -> None:
    """Register the nested documents table as the global temporary view ``NESTED_VIEW``."""
    lake.read(tables.NESTED_DOCUMENTS).createOrReplaceGlobalTempView(NESTED_VIEW)


def nest(lake: Lake) -> None:
    """Write every bronze document fully parsed, keeping values as strings, so that any field can be queried in SQL."""
    save_schema(lake)
    parse_with_saved_schema(lake, with_numbers=False)
    register_nested_view(lake)
