"""Column expressions shared by the text operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The characters 0x20 and 0x09-0x0D, as text and as a class of regular expressions.
SPACES = " \t\n\x0b\f\r"
SPACE_CLASS = r"[\x20\x09-\x0D]"


def ascii_lower(text: Column) -> Column:
    """`text` with A-Z in lower case and all other letters as they are."""
    only_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def as_document(docs: DataFrame, text: str = "text") -> DataFrame:
    """Each row as one struct column `document`, with its `doc_id` and text (null: empty) beside it.

    Operators work on these three names, so other columns of `docs` can have any name.
    """
    return docs.select(
        F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("document"),
        F.col("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))


def with_text(rows: DataFrame, text: Column) -> DataFrame:
    """The columns of `document` with another text, and `n_chars` counted anew where there is one."""
    names = rows.schema["document"].dataType.names
    new = {"text": text, "n_chars": F.char_length(text).cast("bigint")}
    return rows.select(*[new.get(name, F.col(f"document.`{name}`")).alias(name) for name in names])
