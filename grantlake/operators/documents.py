"""Parse bronze rows into patent documents using the declared schema, and add derived columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlake.functions import rules, xml
from grantlake.functions.dates import parse_compact_date
from grantlake.sources.xml_files import read_xml_rows

#: The root element of a patent document.
PATENT_ROOT = "questel-patent-document"

_BIBLIOGRAPHY = "bibliographic-data"
_LANG = xml.attribute("lang")
_TITLE = xml.struct_field(
    lang=_LANG, format=xml.attribute("format"), id=xml.attribute("id"), text=xml.TEXT
)
_CITATION = xml.struct_field(text=xml.TEXT, category=xml.attribute("category"))
_DESCRIPTION = xml.struct_field(
    lang=_LANG, parts=xml.children(heading=xml.text_without("maths"), p=xml.TEXT)
)

#: The declared schema. Only the fields that a job requests are extracted.
FIELDS = {
    "root": xml.NAME,
    "doc_number": xml.first(f"{_BIBLIOGRAPHY}/publication-reference/doc-number"),
    "filing_date": xml.first(f"{_BIBLIOGRAPHY}/application-reference/date"),
    "grant_date": xml.first(
        f"{_BIBLIOGRAPHY}/dates-of-public-availability/publication-of-grant-date/date"
    ),
    "titles": xml.array_field(f"{_BIBLIOGRAPHY}/invention-title", _TITLE),
    "abstract_langs": xml.array_field("abstract", _LANG),
    "abstract": xml.array_field(
        "abstract", xml.struct_field(_lang=_LANG, p=xml.array_field("p"))
    ),
    "priority_claims": xml.array_field(
        f"{_BIBLIOGRAPHY}/priority-claims/priority-claim"
    ),
    "classifications": xml.array_field(
        f"{_BIBLIOGRAPHY}/classifications/classification"
    ),
    "citations": xml.array_field(
        f"{_BIBLIOGRAPHY}/references-cited/citation", _CITATION
    ),
    "applicants": xml.array_field(f"{_BIBLIOGRAPHY}/applicants/applicant"),
    "heading_formulas": xml.array_field(
        "description/heading", xml.array_field("maths/math/title")
    ),
    "descriptions": xml.array_field("description", _DESCRIPTION),
}

#: The fields that title, qualification and publication year are derived from.
RULE_FIELDS = ("titles", "abstract_langs", "grant_date")


def _record(*fields: str) -> xml.XmlField:
    return xml.struct_field(**{name: FIELDS[name] for name in fields})


def _is_parsed(df: DataFrame, *fields: str) -> bool:
    return {"is_well_formed", *fields} <= set(df.columns)


def prefilter_by_element(
    bronze: DataFrame, element: str, min_count: int = 1
) -> DataFrame:
    """Drop unparsed rows that cannot contain a rare element ``min_count`` times, to avoid parsing them."""
    return (
        bronze
        if _is_parsed(bronze)
        else bronze.filter(xml.may_contain_elements("xml_value", element, min_count))
    )


def parse_documents(bronze: DataFrame, *fields: str) -> DataFrame:
    """Parse ``xml_value``, adding ``is_well_formed`` and the requested ``FIELDS`` (null for malformed XML).

    Input that already has these columns is returned unchanged. A report that takes bronze can therefore run
    on the silver table of parsed documents instead, reading only the columns it needs.
    """
    if _is_parsed(bronze, *fields):
        return bronze
    parsed = xml.with_parsed_xml(bronze, "parsed_xml", "xml_value", _record(*fields))
    return parsed.select(
        *bronze.columns,
        F.isnotnull("parsed_xml").alias("is_well_formed"),
        "parsed_xml.*",
    )


def well_formed_documents(bronze: DataFrame, *fields: str) -> DataFrame:
    """Return the well-formed rows with the requested ``FIELDS``, including duplicates and older versions."""
    return parse_documents(bronze, *fields).filter("is_well_formed")


def with_language_rules(documents: DataFrame) -> DataFrame:
    """Add ``title``, ``publication_year`` and ``is_qualified`` to documents that have the ``RULE_FIELDS``."""
    return documents.withColumns(
        {
            "title": rules.title_in("en"),
            "publication_year": rules.publication_year(),
            "is_qualified": rules.is_qualified(),
        }
    )


def with_positional_rules(documents: DataFrame) -> DataFrame:
    """Add ``title``, the ``is_title_en`` flag and ``is_qualified`` using the positional rules."""
    return documents.withColumns(
        {
            "title": rules.positional_title(),
            "is_title_en": rules.positional_marker(),
            "is_qualified": rules.is_positionally_qualified(),
        }
    )


def scan_loose_documents(
    files: DataFrame, row_tag: str = PATENT_ROOT, encoding: str | None = None
) -> DataFrame:
    """Read the document number, English title, counts and grant date of each ``row_tag`` element in XML files."""
    return read_xml_rows(
        files, row_tag, _record("doc_number", *RULE_FIELDS), encoding
    ).select(
        "path",
        "doc_number",
        rules.title_in("en").alias("title"),
        F.size("titles").alias("n_titles"),
        F.size("abstract_langs").alias("n_abstracts"),
        parse_compact_date("grant_date").alias("grant_date"),
    )
