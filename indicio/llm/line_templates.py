"""Removal of lines that recur across documents, by a tree of line templates.

A line descends a tree of fixed depth: its number of tokens, then its first tokens. In the leaf it reaches,
lines are compared field by field; a field is one further token, or a stretch of them in a long line. Tokens
with digits lead to the same leaf but are no sign of likeness, so fields without a word don't count. The values
that most lines of a leaf agree on form its template, the others are variable. A line close to the template
belongs to it, any other line only recurs where it is equal. Each template's lines stay in the first document (by id)
that has one and go from all others.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from zlib import crc32

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType
from xxhash import xxh3_64_intdigest

from indicio.llm.staging import staged
from indicio.llm.text import blocks

LEADING = 3
FIELDS = 16
CLOSE = 0.7  # share of a line's fields with words that must equal the template's
LEAST_EQUAL = 2  # and their number

_DIGITS = b"0123456789"


def _tokens(line: bytes) -> list[bytes]:
    """The line's tokens, with a mark for each that holds a digit: numbers, dates, ids."""
    tokens = line.split()
    if len(line.translate(None, _DIGITS)) < len(line):
        tokens = [b"#" if len(t.translate(None, _DIGITS)) < len(t) else t for t in tokens]
    return tokens


def _key(tokens: list[bytes]) -> int:
    return xxh3_64_intdigest(b" ".join(tokens)) - 2**63


def _fields(tokens: list[bytes]) -> list[int | None]:
    """Hashes of up to FIELDS stretches of about equal length after the leading tokens; None for one without a word."""
    tokens = tokens[LEADING:]
    n, count = len(tokens), min(len(tokens), FIELDS)
    ends = [i * n // count for i in range(count + 1)] if n else []
    stretches = [tokens[a:b] for a, b in zip(ends, ends[1:])]
    return [crc32(b" ".join(part)) - 2**31 if any(t != b"#" for t in part) else None for part in stretches]


def parsed_lines(documents: DataFrame) -> DataFrame:
    """doc_id, line (key of its text), leaf and fields of every line with a token."""

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, docs = batch["text"].tolist(), batch["doc_id"].to_numpy()
            for part in blocks(texts):
                found = [(doc, _key(line.split()), _key([b"%d" % len(tokens), *tokens[:LEADING]]), _fields(tokens))
                         for doc, text in zip(docs[part], texts[part])
                         for line in text.encode("utf-8", "surrogatepass").split(b"\n") if (tokens := _tokens(line))]
                yield pd.DataFrame(found, columns=["doc_id", "line", "leaf", "fields"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    known = documents.select("doc_id", "text").where("doc_id is not null and text is not null")
    return known.mapInPandas(parse, f"doc_id {kind}, line long, leaf long, fields array<int>")


def recurring_lines(documents: DataFrame) -> DataFrame:
    """doc_id and line of the lines whose template an earlier document has; one row each."""
    lines = staged(parsed_lines(documents), "lines")
    shared = lines.groupBy("leaf").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    lines = staged(lines.join(shared.select("leaf"), "leaf"), "shared_lines")
    values = (lines.select("leaf", F.posexplode("fields").alias("place", "value"))
              .groupBy("leaf", "place", "value").agg(F.count("*").alias("n"))
              .groupBy("leaf", "place").agg(F.max(F.struct("n", "value")).alias("top")))
    templates = values.groupBy("leaf").agg(F.array_sort(F.collect_list(F.struct("place", "top.value"))).alias("template"))
    equal = F.size(F.filter(F.zip_with("fields", "template.value", lambda a, b: a == b), lambda same: same))
    worded = F.size(F.filter("fields", lambda field: field.isNotNull()))
    grouped = lines.join(templates, "leaf", "left").select("doc_id", "line", F.when(
        (equal >= CLOSE * worded) & (equal >= LEAST_EQUAL), F.col("leaf")).otherwise(F.col("line")).alias("template"))
    first = grouped.groupBy("template").agg(F.min("doc_id").alias("first"))
    return grouped.join(first, "template").where("doc_id > first").select("doc_id", "line").distinct()


def drop_recurring_lines(documents: DataFrame) -> DataFrame:
    """`documents` without the recurring lines in `text`, and with their number as `dropped_lines`.

    Lines repeated inside one document stay, as do lines without a token. Rows with the same id count
    as one document and lose the same lines; rows without an id, and null texts, stay as they are. A
    column named `dropped_lines` is replaced.
    """
    documents = documents.drop("dropped_lines")
    gone = recurring_lines(documents).groupBy("doc_id").agg(F.collect_list("line").alias("recurring lines"))

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [_without(t, g) for t, g in zip(batch["text"].to_pylist(), batch["recurring lines"].to_pylist())]
            columns = {name: batch[name] for name in batch.schema.names if name != "recurring lines"}
            columns["text"] = pa.array([p[0] for p in pairs], batch.schema.field("text").type)
            columns["dropped_lines"] = pa.array([p[1] for p in pairs], pa.int32())
            yield pa.RecordBatch.from_pydict(columns)

    schema = StructType([*documents.schema, StructField("dropped_lines", IntegerType())])
    return documents.join(gone, "doc_id", "left").select(*documents.columns, "recurring lines").mapInArrow(rewrite, schema)


def _without(text: str | None, lines: Iterable[int] | None) -> tuple[str | None, int]:
    """The text without the lines of these keys, and their number."""
    if text is None or lines is None:
        return text, 0
    gone, own = set(lines), text.split("\n")
    stay = [line for line in own if _key(line.encode("utf-8", "surrogatepass").split()) not in gone]
    return "\n".join(stay), len(own) - len(stay)
