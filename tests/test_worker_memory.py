"""Tests for Python worker memory usage during parsing and unpacking. All documents are synthetic."""

import io
import sys
import tarfile
import tracemalloc

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from grantlake.functions import xml
from grantlake.operators.citations import compute_pagerank
from grantlake.operators.documents import FIELDS
from grantlake.operators.quality import miscoded_english

N_DOCUMENTS = 4000
PADDING = f"<!--{'x' * 5000}-->"
MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def _profile_parse_memory(spark, body, field_name):
    """Parse 20 MB of XML in one batch, recording the worker's Python ``objects`` and ``arrow_bytes`` per document."""
    record_field = xml.struct_field(
        number=xml.attribute("n"),
        value=FIELDS[field_name],
        objects=xml.XmlField(LongType(), lambda _: sys.getallocatedblocks()),
        arrow_bytes=xml.XmlField(LongType(), lambda _: pa.total_allocated_bytes()),
    )
    xml_col = F.concat(
        F.format_string('<a n="%d">', "id"), F.lit(body), F.lit(f"{PADDING}</a>")
    )
    # Use a new session because other tests may have lowered the shared session's batch size.
    parsed_df = (
        spark.newSession()
        .range(N_DOCUMENTS, numPartitions=1)
        .withColumn("parsed", xml.parse_xml(xml_col, record_field))
    )
    return parsed_df.select("id", "parsed.*").collect()


def test_parsed_abstracts_do_not_accumulate_in_memory_within_batch(spark):
    rows = _profile_parse_memory(
        spark, f"<abstract>{'<p>a pump</p>' * 20}</abstract>", "abstract"
    )
    assert [len(row.value[0].p) for row in rows] == [20] * N_DOCUMENTS
    assert max(row.objects for row in rows) - rows[0].objects < 5 * N_DOCUMENTS


def test_parses_two_xml_columns_in_one_select(spark):
    parsed_cols = (
        xml.parse_xml(F.format_string(f"<a>{word}%d</a>", "id"), xml.TEXT)
        for word in ("pump", "seal")
    )
    assert spark.range(1).select(*parsed_cols).collect() == [("pump0", "seal0")]


def test_parsing_titles_does_not_copy_entire_batch(spark):
    rows = _profile_parse_memory(
        spark,
        "<bibliographic-data><invention-title lang='EN'/></bibliographic-data>",
        "titles",
    )
    assert [row.value[0].lang for row in rows] == ["EN"] * N_DOCUMENTS
    assert max(row.arrow_bytes for row in rows) < N_DOCUMENTS * len(PADDING) / 2


def test_citations_are_emitted_in_chunks_and_stay_aligned_with_input_rows(spark):
    citations = (
        f"<references-cited>{'<citation>EP%1$d</citation>' * 20}</references-cited>"
    )
    body = F.format_string(
        f"<bibliographic-data>{citations}</bibliographic-data>", "id"
    )
    rows = _profile_parse_memory(
        spark,
        F.when(F.col("id") % 7 > 1, body).when(F.col("id") % 7 == 1, "<unclosed>"),
        "citations",
    )
    parsed_rows = [row for row in rows if row.number]
    expected = [(n, f"EP{n}") for n in range(N_DOCUMENTS) if n % 7 > 1]
    assert (
        len(rows) == N_DOCUMENTS
        and [(row.id, row.value[-1].text) for row in parsed_rows] == expected
    )
    assert (
        max(row.objects for row in parsed_rows) - parsed_rows[0].objects
        < 5 * N_DOCUMENTS
    )


def _create_large_bronze_df(session, body):
    """Create a bronze DataFrame with 20 MB of XML in a single partition."""
    name_col = F.col("id").cast("string")
    xml_col = F.format_string(f'<a n="%d">{body}{PADDING}</a>', "id")
    return session.range(N_DOCUMENTS, numPartitions=1).select(
        name_col.alias("file_path"),
        name_col.alias("filename"),
        xml_col.alias("xml_value"),
    )


def _make_batch_size_field():
    """Return a string field that reports the size in bytes of the Arrow batch containing the document."""

    def get_batch_size(_):
        frame = sys._getframe()
        while frame.f_code.co_name != "read_xml":
            frame = frame.f_back
        return str(frame.f_locals["values"].nbytes)

    return xml.XmlField(StringType(), get_batch_size)


def test_miscoded_english_uses_small_arrow_batches(spark, monkeypatch):
    title_field = xml.struct_field(
        lang=xml.attribute("lang"), text=_make_batch_size_field()
    )
    monkeypatch.setitem(
        FIELDS, "titles", xml.array_field("invention-title", title_field)
    )
    rows = miscoded_english(
        _create_large_bronze_df(
            spark.newSession(), "<invention-title lang='EN'/><abstract lang='EN'/>"
        )
    ).collect()
    assert len(rows) == N_DOCUMENTS and max(int(row.title) for row in rows) < 5_000_000


def test_user_configured_arrow_batch_size_is_preserved(spark):
    session = spark.newSession()
    session.conf.set(MAX_BATCH_BYTES_KEY, "32m")
    sizes_df = xml.with_parsed_xml(
        _create_large_bronze_df(session, ""),
        "size",
        "xml_value",
        _make_batch_size_field(),
    ).select("size")
    assert min(int(row.size) for row in sizes_df.collect()) > N_DOCUMENTS * len(PADDING)


def test_compute_pagerank_uses_small_arrow_batches(spark, monkeypatch):
    get_batch_size = _make_batch_size_field().read
    monkeypatch.setitem(
        FIELDS,
        "doc_number",
        xml.XmlField(
            StringType(), lambda root: f"{root.get('n')} {get_batch_size(root)}"
        ),
    )
    rows = compute_pagerank(
        _create_large_bronze_df(spark.newSession(), ""), iterations=1
    ).collect()
    assert (
        len(rows) == N_DOCUMENTS
        and max(int(row.doc_number.split()[1]) for row in rows) < 5_000_000
    )
