"""XML export of warehouse tables.

Each table becomes one folder of XML part files under a ``Chess`` root, with
a group tag per table and a row tag per row; every column is its own child
element, nulls are written as the text ``NULL``, booleans as 1 or 0 and
timestamps as ``yyyy-MM-dd HH:mm:ss``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROOT_TAG = "Chess"
NULL_TEXT = "NULL"

# A '>' inside text (not closing a tag) is escaped as well.  The pattern
# begins with it, so that only the text before a '>' is looked at.
_TEXT_GT = r">(?<!</?[A-Za-z][A-Za-z0-9_]{0,60}>)"


def xml_ready(df: DataFrame, names: dict[str, str]) -> DataFrame:
    """Renames columns to their element names and types values for XML."""
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, T.BooleanType):
            c = c.cast("int")
        elif isinstance(field.dataType, (T.TimestampType, T.TimestampNTZType)):
            c = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
        cols.append(c.alias(names.get(field.name, field.name)))
    return df.select(*cols)


def row_elements(df: DataFrame, row_tag: str) -> Column:
    """Each row as one XML element string."""
    text = F.to_xml(F.struct(*[F.col(c) for c in df.columns]), {"rowTag": row_tag, "nullValue": NULL_TEXT})
    return F.regexp_replace(text, _TEXT_GT, "&gt;")


def write_xml(df: DataFrame, path: str, group: str, row_tag: str) -> None:
    """Writes one table as XML part files with ``group`` as root tag."""
    (df.write.mode("overwrite").format("xml").option("rootTag", group).option("rowTag", row_tag)
     .option("nullValue", NULL_TEXT).save(path))


def read_xml(spark, path: str, row_tag: str, schema) -> DataFrame:
    return (spark.read.format("xml").option("rowTag", row_tag).option("nullValue", NULL_TEXT)
            .schema(schema).load(path))
