"""Extract link targets from XML bodies.

Spark's `xpath` is unsuitable: it fails the task on malformed input, skips empty targets and splits
targets that contain nested markup.
"""

from xml.etree import ElementTree
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, StringType, StructField, StructType
from pyspark.sql.pandas.types import to_arrow_type

PARSED_BODY_SCHEMA = StructType(
    [
        StructField("targets", ArrayType(StringType())),
        StructField("error", StringType()),
    ]
)


def parse_links(body: Column) -> Column:
    """Parse an XML body into a struct of its link `targets` and, if it is malformed, the parser's `error`.

    A target is the full text of a `<target>` that is a direct child of a `<link>`, in any namespace and
    at any depth. Null and malformed bodies yield no targets. External entities are never fetched and
    are treated as empty.
    """
    return arrow_udf(_parse_batch, PARSED_BODY_SCHEMA)(body)


def _parse_batch(bodies: pa.Array) -> pa.Array:
    return pa.array(
        [_parse_body(body.as_py()) for body in bodies],
        to_arrow_type(PARSED_BODY_SCHEMA),
    )


def _parse_body(body: str | None) -> tuple[list[str], str | None]:
    if body is None:
        return [], None
    try:
        root = (
            _parse_with_entities(body)
            if "<!DOCTYPE" in body
            else ElementTree.fromstring(body)
        )
    except (ElementTree.ParseError, expat.ExpatError) as error:
        return [], str(error)
    targets = [
        "".join(child.itertext())
        for element in root.iter()
        if element.tag.rpartition("}")[2] == "link"
        for child in element
        if child.tag.rpartition("}")[2] == "target"
    ]
    return targets, None


def _parse_with_entities(body: str) -> ElementTree.Element:
    # Use expat directly, because ElementTree's parser reports unfetched external entities as undefined.
    builder = ElementTree.TreeBuilder()
    parser = expat.ParserCreate(namespace_separator="}")
    (
        parser.StartElementHandler,
        parser.EndElementHandler,
        parser.CharacterDataHandler,
    ) = (builder.start, builder.end, builder.data)
    parser.Parse(body, True)
    return builder.close()
