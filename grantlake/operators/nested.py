"""Parse whole documents into nested rows, using a schema built from their inferred layout.

Field names follow Spark's XML source: attributes are prefixed with an underscore, and the text of an element that also
has attributes or children is ``_VALUE``. Unlike that source, parsing is strict and no value is lost:

- A mixed-content element also has ``#all``, its text in document order with inline tags removed.
- Names that differ only in case would be ambiguous in Spark, so they get a numeric suffix: ``kind``, ``Kind~2``.
- Spark cannot handle arbitrarily deep or wide schemas. Values beyond the limits, and values that do not match a
  saved schema, are stored with their paths in ``#rest``, the document's rescued data field.
"""

import json
from dataclasses import dataclass, field
from xml.etree.ElementTree import Element

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from grantlake.functions import xml
from grantlake.operators.layout import (
    VALUE_TYPES,
    elements_by_path,
    own_text,
    value_type,
)

VALUE, ALL_TEXT, REST, CORRUPT = "_VALUE", "#all", "#rest", "_corrupt_record"

# Approximate limits of Spark's analyser and the Parquet writer. The most frequent paths become columns.
_COLUMN_DEPTH, _COLUMN_PATHS = 32, 4000
_NUMBER_TYPES = {
    VALUE_TYPES.index("long"): (LongType(), int),
    VALUE_TYPES.index("double"): (DoubleType(), float),
}
_REST_TYPE = ArrayType(
    StructType().add("path", StringType()).add("value", StringType())
)
# The JSON is generated internally, so fail fast on parse errors and treat ``CORRUPT`` as a regular field.
_JSON_OPTIONS = {
    "mode": "FAILFAST",
    "columnNameOfCorruptRecord": "#none",
    "maxStringLen": 2**31 - 1,
}


@dataclass
class XmlSchema:
    """Schema node for an element or attribute: its field name, and ``attributes`` and ``children`` by XML name."""

    name: str = ""
    is_array: bool = False
    type_no: int = 0
    attributes: dict[str, "XmlSchema"] = field(default_factory=dict)
    children: dict[str, "XmlSchema"] = field(default_factory=dict)

    def name_fields(self) -> None:
        """Assign field names to all descendants. When names collide, the lowercase one gets no suffix."""
        nodes = {f"_{name}": node for name, node in self.attributes.items()}
        nodes |= {
            f"#{name}" if name.startswith("_") else name: node
            for name, node in self.children.items()
        }
        name_counts = {VALUE.lower(): 1, CORRUPT: 1}
        for name in sorted(nodes, reverse=True):
            name_counts[name.lower()] = suffix = name_counts.get(name.lower(), 0) + 1
            nodes[name].name = name if suffix == 1 else f"{name}~{suffix}"
            nodes[name].name_fields()

    def struct_type(self) -> StructType:
        """Return the struct type for an element with attributes or children."""
        nodes = [*self.attributes.values(), *self.children.values()]
        struct = StructType(
            [StructField(node.name, node.data_type()) for node in nodes]
        )
        if self.type_no:
            struct.add(VALUE, self._value_type())
        return (
            struct.add(ALL_TEXT, StringType())
            if self.type_no and self.children
            else struct
        )

    def data_type(self) -> DataType:
        """Return the Spark data type of this node's field."""
        item_type = (
            self.struct_type()
            if self.attributes or self.children
            else self._value_type()
        )
        return ArrayType(item_type) if self.is_array else item_type

    def _value_type(self) -> DataType:
        return (
            _NUMBER_TYPES[self.type_no][0]
            if self.type_no in _NUMBER_TYPES
            else StringType()
        )

    def _value(self, text: str, path: str, rescued: list[dict]) -> str | float | None:
        if self.type_no not in _NUMBER_TYPES:
            return text
        if (inferred_type := value_type(text)) > self.type_no:
            rescued.append({"path": path, "value": text})
        return (
            _NUMBER_TYPES[self.type_no][1](text)
            if 0 < inferred_type <= self.type_no
            else None
        )

    def read_fields(self, element: Element, path: str, rescued: list[dict]) -> dict:
        """Return an element's fields by name, appending values that do not match the schema to ``rescued``."""
        fields = {}
        for name, value in element.items():
            if node := self.attributes.get(name):
                fields[node.name] = node._value(value, f"{path}/@{name}", rescued)
            else:
                rescued.append({"path": f"{path}/@{name}", "value": value})
        for child in element:
            node = self.children.get(child.tag)
            child_path = f"{path}/{child.tag}"
            if node is None or (node.name in fields and not node.is_array):
                rescued += _flatten_element(child, path)
                continue
            item = node.read_fields(child, child_path, rescued)
            item = item if node.attributes or node.children else item[VALUE]
            if node.is_array:
                fields.setdefault(node.name, []).append(item)
            else:
                fields[node.name] = item

        text = own_text(element).strip(xml.XML_SPACE)
        if not (self.attributes or self.children) or (text and self.type_no):
            fields[VALUE] = self._value(text, path, rescued)
        elif text:
            rescued.append({"path": path, "value": text})
        if self.type_no and len(element):
            fields[ALL_TEXT] = xml.TEXT.read(element)
        return fields


def _flatten_element(subtree: Element, parent_path: str) -> list[dict]:
    values = []
    for path, element, _ in elements_by_path(subtree):
        values.append(
            {
                "path": parent_path + path,
                "value": own_text(element).strip(xml.XML_SPACE),
            }
        )
        values += [
            {"path": f"{parent_path}{path}/@{name}", "value": value}
            for name, value in element.items()
        ]
    return values


def layout_schema(layout: DataFrame, with_numbers: bool = True) -> XmlSchema:
    """Build a schema from the output of :func:`grantlake.operators.layout.infer_layout`, merging all roots."""
    shallow_paths = layout.filter(
        F.regexp_count("xml_path", F.lit("/")) <= _COLUMN_DEPTH + 1
    )
    root = XmlSchema()
    for row in sorted(
        shallow_paths.orderBy(F.desc("n_rows"), "xml_path").take(_COLUMN_PATHS)
    ):
        node = root
        for name in row.xml_path.split("/")[2:]:
            node = (node.attributes if name[0] == "@" else node.children).setdefault(
                name.lstrip("@"), XmlSchema()
            )
        type_name = (
            row.value_type if with_numbers or row.value_type == "none" else "string"
        )
        node.is_array |= row.is_array
        node.type_no = max(node.type_no, VALUE_TYPES.index(type_name))
    root.name_fields()
    return root


def parse_nested(bronze: DataFrame, schema: XmlSchema) -> DataFrame:
    """Parse each document into a ``parsed_xml`` struct. Malformed documents populate only ``_corrupt_record``."""

    def to_json(root: Element) -> str:
        rescued: list[dict] = []
        return json.dumps(
            schema.read_fields(root, "", rescued) | {REST: rescued or None},
            ensure_ascii=False,
        )

    # JSON omits a document's many missing fields and supports deeper nesting than Arrow.
    parsed = xml.with_parsed_xml(
        bronze, "json", "xml_value", xml.XmlField(StringType(), to_json)
    )
    corrupt_json = F.to_json(F.struct(F.col("xml_value").alias(CORRUPT)))
    document_type = (
        schema.struct_type().add(REST, _REST_TYPE).add(CORRUPT, StringType())
    )
    document = F.from_json(
        F.coalesce("json", corrupt_json), document_type, _JSON_OPTIONS
    )
    return parsed.withColumns(
        {"is_parsed": F.isnotnull("json"), "parsed_xml": document}
    ).drop("xml_value", "json")


def _values_at_path(documents: DataFrame, path: str) -> tuple[Column, DataType]:
    """Return an array of all values at a field path under ``parsed_xml``, and its element type."""
    values = F.array("parsed_xml")
    data_type = documents.schema["parsed_xml"].dataType
    for name in path.split("/"):
        if not isinstance(data_type, StructType) or name not in data_type.names:
            return F.array().cast("array<string>"), StringType()
        values = F.array_compact(values[name])
        data_type = data_type[name].dataType
        if isinstance(data_type, ArrayType):
            values = F.flatten(values)
            data_type = data_type.elementType
    return values, data_type


def _leaf_values(value: Column, data_type: DataType) -> Column:
    """Flatten a nested value into a string array of its attribute values and direct element text."""
    if isinstance(data_type, ArrayType):
        return F.coalesce(
            F.flatten(
                F.transform(
                    value, lambda item: _leaf_values(item, data_type.elementType)
                )
            ),
            F.array(),
        )
    if isinstance(data_type, StructType):
        fields = [f for f in data_type if f.name not in (ALL_TEXT, REST, CORRUPT)]
        return F.concat(
            F.array().cast("array<string>"),
            *(_leaf_values(value[f.name], f.dataType) for f in fields),
        )
    return F.array(value.cast("string"))


def first_value(documents: DataFrame, path: str) -> Column:
    """Return the first attribute value or element text at a path such as ``a/b`` or ``a/@c``, or null if absent."""
    values, data_type = _values_at_path(documents, path.replace("@", "_"))
    value = F.get(values, 0)
    if isinstance(data_type, StructType):
        text_cols = [
            value[name].cast("string")
            for name in (ALL_TEXT, VALUE)
            if name in data_type.names
        ]
        children_type = StructType([f for f in data_type if not f.name.startswith("_")])
        value = F.coalesce(
            *text_cols, F.concat_ws("", _leaf_values(value, children_type))
        )
    rescued = F.filter(
        F.col("parsed_xml")[REST], lambda entry: entry["path"] == f"/{path}"
    )
    value = F.coalesce(value.cast("string"), F.get(rescued, 0)["value"])
    return value if "@" in path else F.nullif(value, F.lit(""))


def summarise(documents: DataFrame) -> DataFrame:
    """Extract selected nested fields missing from the declared schema, and count non-blank values per document."""
    document = F.col("parsed_xml")
    column_values = _leaf_values(document, documents.schema["parsed_xml"].dataType)
    values = F.concat(column_values, F.coalesce(document[REST]["value"], F.array()))
    n_values = F.size(
        F.filter(values, lambda value: value.rlike(f"[^{xml.XML_SPACE}]"))
    )
    sheet_count = first_value(documents, "bibliographic-data/sheet-count")
    return documents.select(
        "file_path",
        "filename",
        "is_parsed",
        first_value(documents, "@lang").alias("language"),
        first_value(documents, "bibliographic-data/publication-reference/kind").alias(
            "kind"
        ),
        first_value(documents, "bibliographic-data/legal-status").alias("legal_status"),
        F.when(
            sheet_count.rlike(r"\A[0-9]{1,18}\z"), sheet_count.try_cast("bigint")
        ).alias("sheet_count"),
        F.when(F.col("is_parsed"), n_values).cast("bigint").alias("n_values"),
    )
