"""Strict XML parsing into declared fields.

Spark's ``from_xml`` is unsuitable for the lake's rules: it accepts junk after the root element, keeps only the
last text node of a title like ``H<sub>2</sub>O pump``, and returns inline markup mixed with decoded text. Fields
are therefore extracted in Arrow batches by the standard library's C parser. All rules remain Spark expressions.
"""

from collections.abc import Callable, Iterator
from typing import Any, BinaryIO, NamedTuple
from xml.etree.ElementTree import Element, TreeBuilder
from xml.parsers import expat

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from grantlake.core.ragged import slice_by_cost
from grantlake.session import BATCH_SETTINGS, apply_defaults

XML_SPACE = " \t\r\n"
_READ_BUFFER_BYTES = 1 << 20
# Parsing uses several times the input size in memory, so each batch is parsed and returned in slices of this size.
_SLICE_BYTES = 1 << 20


class XmlField(NamedTuple):
    """A field to extract from an XML element, defined by its Spark type and a reader function."""

    data_type: DataType
    read: Callable[[Element], Any]


#: The element's text content, decoded and trimmed, with inline tags stripped. Null if empty.
TEXT = XmlField(
    StringType(), lambda element: "".join(element.itertext()).strip(XML_SPACE) or None
)
#: The element's tag name, verbatim.
NAME = XmlField(StringType(), lambda element: element.tag)


def attribute(name: str) -> XmlField:
    """Define a field that reads an attribute of the element, or null if it is absent."""
    return XmlField(StringType(), lambda element: element.get(name))


def text_without(excluded_tag: str) -> XmlField:
    """Define a field like ``TEXT`` that skips ``excluded_tag`` elements and their content."""

    def read(element: Element) -> str | None:
        fragments, stack = [], [element]
        while stack:
            if isinstance(node := stack.pop(), str):
                fragments.append(node)
            elif node.tag != excluded_tag:
                fragments.append(node.text or "")
                stack += [
                    part
                    for child in reversed(node)
                    for part in (child.tail or "", child)
                ]
        return "".join(fragments).strip(XML_SPACE) or None

    return XmlField(StringType(), read)


def children(**text_fields: XmlField) -> XmlField:
    """Define an array of ``name`` and ``text`` structs for the children with the given tags, in document order."""
    data_type = ArrayType(
        StructType(
            [StructField("name", StringType()), StructField("text", StringType())]
        )
    )
    readers = {tag: field.read for tag, field in text_fields.items()}
    return XmlField(
        data_type,
        lambda parent: [
            (el.tag, readers[el.tag](el)) for el in parent if el.tag in readers
        ],
    )


def array_field(path: str, item: XmlField = TEXT) -> XmlField:
    """Define an array of ``item`` for each element at ``path``, in document order. Elements may repeat at any level."""
    segments, read_item = path.split("/"), item.read

    def read(element: Element) -> list:
        matches = [element]
        for segment in segments:
            matches = [child for parent in matches for child in parent.findall(segment)]
        return [read_item(match) for match in matches]

    return XmlField(ArrayType(item.data_type), read)


def first(path: str, item: XmlField = TEXT) -> XmlField:
    """Define a field that reads ``item`` from the first element at ``path``, or null if there is none."""
    read_all = array_field(path, item).read
    return XmlField(item.data_type, lambda element: next(iter(read_all(element)), None))


def struct_field(**fields: XmlField) -> XmlField:
    """Define a struct of fields read from the same element."""
    readers = [field.read for field in fields.values()]
    data_type = StructType(
        [StructField(name, field.data_type) for name, field in fields.items()]
    )
    return XmlField(
        data_type, lambda element: tuple([read(element) for read in readers])
    )


def _set_handlers(
    parser: "expat.XMLParserType",
    start: Callable,
    end: Callable | None = None,
    data: Callable | None = None,
) -> None:
    """Set all three handlers. The parser's type hint is quoted because the type cannot be serialized to executors."""
    (
        parser.StartElementHandler,
        parser.EndElementHandler,
        parser.CharacterDataHandler,
    ) = (start, end, data)


def root_of(xml: bytes) -> Element | None:
    """Parse UTF-8 bytes and return the root element, or None if they are not a single well-formed document."""
    parser = expat.ParserCreate("utf-8", intern=None)
    builder = TreeBuilder()
    _set_handlers(parser, builder.start, builder.end, builder.data)
    try:
        parser.Parse(xml, True)
    except expat.ExpatError:
        return None
    return builder.close()


def parse_xml(xml: Column | str, field: XmlField) -> Column:
    """Extract ``field`` from the root element of each string, or null unless the whole string is well-formed XML.

    External entities are never fetched, and names are matched verbatim, without namespace processing.
    """
    xml_col = F.col(xml) if isinstance(xml, str) else xml
    read = field.read
    arrow_type = to_arrow_type(field.data_type)

    def parse_slice(values: pa.Array) -> pa.Array:
        # Reruns leave duplicate rows in bronze, so parse each distinct value only once per slice.
        encoded = values.dictionary_encode()
        roots = map(root_of, encoded.dictionary.to_numpy(zero_copy_only=False))
        return pa.array(
            [None if root is None else read(root) for root in roots], arrow_type
        ).take(encoded.indices)

    @F.arrow_udf(field.data_type)
    def read_xml(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start, stop in slice_by_cost(
                pc.binary_length(batch).fill_null(0).to_numpy(), _SLICE_BYTES
            ):
                yield parse_slice(batch[start:stop])

    # The UDF is deterministic, but marking it otherwise stops Spark from inlining it into every downstream filter.
    return read_xml.asNondeterministic()(xml_col.cast("binary"))


def with_parsed_xml(
    df: DataFrame, output_col: str, xml: Column | str, field: XmlField
) -> DataFrame:
    """Add the result of :func:`parse_xml` as ``output_col``, sending the XML to Python in small batches.

    Spark reads the batch size from the session at execution time, so ``BATCH_SETTINGS`` remain set after this call.
    """
    apply_defaults(df.sparkSession, BATCH_SETTINGS)
    return df.withColumn(output_col, parse_xml(xml, field))


def may_contain_elements(xml: Column | str, tag: str, min_count: int = 1) -> Column:
    """Return a cheap pre-parse filter that is false only if the XML cannot contain ``min_count`` ``tag`` elements.

    An entity can expand to any markup, so XML with an entity declaration always passes.
    """
    prefix = F.substring_index(xml, f"<{tag}", min_count)
    return (F.octet_length(prefix) < F.octet_length(xml)) | F.contains(
        xml, F.lit("<!ENTITY")
    )


def iter_elements(
    stream: BinaryIO, target_tag: str, encoding: str | None = None
) -> Iterator[Element]:
    """Yield the outermost ``target_tag`` elements that are fully parsed before the stream's first XML error."""
    parser = expat.ParserCreate(encoding, intern=None)
    completed_elements: list[Element] = []

    def handle_start(tag: str, attributes: dict[str, str]) -> None:
        if tag != target_tag:
            return
        builder = TreeBuilder()
        element = builder.start(tag, attributes)

        def handle_end(end_tag: str) -> None:
            if builder.end(end_tag) is element:
                completed_elements.append(element)
                _set_handlers(parser, handle_start)

        _set_handlers(parser, builder.start, handle_end, builder.data)

    _set_handlers(parser, handle_start)
    finished = False
    while not finished:
        chunk = stream.read(_READ_BUFFER_BYTES)
        finished = not chunk
        try:
            parser.Parse(chunk, finished)
        except (expat.ExpatError, LookupError, ValueError):
            # LookupError and ValueError are raised when the declared encoding is unsupported.
            finished = True
        yield from completed_elements
        completed_elements.clear()
