"""Names and schemas of the lake's tables."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Table:
    """A catalog table definition. ``schema`` is a DDL string, or None if it is inferred from the data."""

    database: str
    name: str
    schema: str | None
    #: Primary key columns, for tables that are upserted.
    keys: tuple[str, ...] = ()
    #: Columns with Bloom filters, which let point lookups skip most of the table.
    lookups: tuple[str, ...] = ()
    #: Whether the table is partitioned by the period in ``filename``, so a delivery touches only some partitions.
    is_partitioned: bool = False

    def __str__(self) -> str:
        return f"{self.database}.{self.name}"


BRONZE = "l_bronze"
SILVER = "l_silver"
GOLD = "l_gold"

_MEMBER = "file_path string, filename string"
_ABSTRACTS = "array<struct<_lang: string, p: array<string>>>"
_TITLES = "array<struct<lang: string, format: string, id: string, text: string>>"
_ITEM = "filename string, position int, item_value string"

# Bronze: raw archive members, stored as received.
RAW_DATA = Table(
    BRONZE, "raw_data", f"{_MEMBER}, xml_value string", lookups=("filename",)
)
UNPACK_QUARANTINE = Table(
    BRONZE, "quarantine", f"{_MEMBER}, xml_value string, error string"
)

# Silver: records parsed from bronze and from the topic lists.
ACCEPTED_XML = Table(SILVER, "accepted_xml", RAW_DATA.schema)
REJECTED_XML = Table(SILVER, "rejected_xml", f"{RAW_DATA.schema}, reason string")
XML_LAYOUT = Table(
    SILVER,
    "xml_layout",
    "xml_path string, n_rows bigint, is_array boolean, value_type string",
)
PARSED_DOCUMENTS = Table(
    SILVER,
    "parsed_documents",
    f"{RAW_DATA.schema}, is_well_formed boolean, root string, doc_number string, filing_date string, "
    f"grant_date string, titles {_TITLES}, abstract_langs array<string>, abstract {_ABSTRACTS}, "
    "priority_claims array<string>, classifications array<string>, "
    "citations array<struct<text: string, category: string>>, applicants array<string>, "
    "heading_formulas array<array<string>>, "
    "descriptions array<struct<lang: string, parts: array<struct<name: string, text: string>>>>",
)
CURATED_DATA = Table(
    SILVER,
    "curated_data",
    f"{_MEMBER}, title string, is_title_en string, grant_date string, is_qualified boolean, "
    f"titles {_TITLES}, abstract {_ABSTRACTS}",
)
QUALIFIED_DATA = Table(
    SILVER,
    "qualified_data",
    f"filename string, file_path string, title string, abstract {_ABSTRACTS}, publication_year int",
    is_partitioned=True,
)
# Change data feed for the qualified table: ``change`` is -1 for a deleted row and 1 for an inserted row.
QUALIFIED_CHANGES = Table(
    SILVER, "qualified_changes", f"{QUALIFIED_DATA.schema}, change int"
)
NESTED_DOCUMENTS = Table(SILVER, "nested_documents", None)
UNQUALIFIED_DATA = Table(SILVER, "unqualified_data", _MEMBER)
PARSE_QUARANTINE = Table(SILVER, "quarantine", RAW_DATA.schema)
STREAM_QUARANTINE = Table(SILVER, "stream_quarantine", RAW_DATA.schema)
CURRENT_DOCUMENTS = Table(
    SILVER,
    "current_documents",
    "filename string, file_path string, title string, publication_year int, is_qualified boolean",
    keys=("filename",),
    is_partitioned=True,
)
DOCUMENT_HISTORY = Table(
    SILVER,
    "document_history",
    "filename string, version_no int, valid_from string, valid_to string, "
    "title string, abstract string, grant_date string",
)
DESCRIPTION_SECTIONS = Table(
    SILVER,
    "description_sections",
    "filename string, section_no int, lang string, heading string, n_paragraphs int, body string",
)
CLASSIFICATIONS = Table(SILVER, "classifications", _ITEM)
APPLICANTS = Table(SILVER, "applicants", _ITEM)
CITATIONS = Table(SILVER, "citations", f"{_ITEM}, category string")
PRIORITIES = Table(SILVER, "priorities", _ITEM)
LIST_LINES = Table(
    SILVER,
    "list_lines",
    "list_name string, path string, folder_name string, file_name string, region string, date date",
)
UNDATED_LIST_LINES = Table(SILVER, "undated_list_lines", LIST_LINES.schema)

# Gold: aggregates, indexes and model outputs.
LIST_LINES_PER_DATE = Table(GOLD, "list_lines_per_date", "date date, n bigint")
WORD_FREQUENCY = Table(GOLD, "word_frequency", "lang string, word string, n bigint")
RUNNING_WORD_FREQUENCY = Table(
    GOLD, "running_word_frequency", WORD_FREQUENCY.schema, keys=("lang", "word")
)
ENGLISH_WORD_COUNTS = Table(GOLD, "english_word_counts", "word string, n bigint")
COUNTED_ABSTRACTS = Table(
    GOLD,
    "counted_abstracts",
    "filename string, file_path string, text string, replaced_text string",
    keys=("filename",),
    is_partitioned=True,
)
VOCABULARY_SKETCHES = Table(
    GOLD,
    "vocabulary_sketches",
    "lang string, publication_year int, n_occurrences bigint, sketch binary",
)
INVERTED_INDEX = Table(
    GOLD,
    "inverted_index",
    "word string, block_no int, n_docs int, df bigint, postings string",
)
SEARCH_ALERTS = Table(
    GOLD, "search_alerts", "search_id bigint, filename string", is_partitioned=True
)
PUBLISHED_VERSIONS = Table(
    GOLD,
    "published_versions",
    "filename string, file_path string, digest binary",
    keys=("filename",),
    is_partitioned=True,
)
DAILY_DELIVERIES = Table(
    GOLD,
    "daily_deliveries",
    "arrival_day date, n_archives bigint, total_bytes bigint, n_empty bigint, n_late bigint",
    keys=("arrival_day",),
)
TOPIC_SCORES = Table(
    GOLD,
    "topic_scores",
    "topic string, filename string, label int, is_test boolean, score double",
)
TOPIC_AUC = Table(
    GOLD, "topic_auc", "topic string, n_positive bigint, n_negative bigint, auc double"
)
LIST_CLOSENESS = Table(
    GOLD,
    "list_closeness",
    "list_name string, filename string, role string, score double",
)
LIST_AUC = Table(
    GOLD,
    "list_auc",
    "list_name string, n_positive bigint, n_negative bigint, auc double",
)
DOCUMENT_CLUSTERS = Table(
    GOLD, "document_clusters", "filename string, n_words bigint, cluster int"
)
CLUSTER_SUMMARIES = Table(
    GOLD, "cluster_summaries", "cluster int, n_documents bigint, leading_words string"
)


def declared_tables() -> list[Table]:
    """Return all tables defined in this module."""
    return [value for value in globals().values() if isinstance(value, Table)]
