"""Price documents of any size, read bit by bit.

A delivered document can hold hundreds of gigabytes of JSON in one gzip file,
often on a single line, so it may never be held as a whole. Here Spark's text
reader decompresses each file as a stream and hands it on in short pieces, cut
at closing braces. One pass over these pieces finds where each element of
``in_network`` ends and emits its text as a row; Spark then parses the rows with
the usual schema. A task holds one element at a time, however long its document.

A gzip file is still read from start to end by one task. What follows runs on
the items, spread over all tasks.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.session import new_work_dir
from ratelens.sources.documents import HEADER_COLUMNS, ITEM
from ratelens.sources.sinks import stage

CUT = "}"
_BLANK = re.compile(r"[ \t\r\n]*")
_DECODER = json.JSONDecoder()
_ELEMENTS = "doc_id bigint, item_seq int, value string, problem string"


class _Text:
    """JSON text that arrives in pieces; what has been read is forgotten."""

    def __init__(self, pieces: Iterable[str]):
        self.pieces, self.text, self.at = iter(pieces), "", 0

    def more(self, least: int = 1) -> bool:
        """Take in ``least`` further characters, or what is left; False at the end."""
        parts, size = [self.text[self.at:]], 0
        for piece in self.pieces:
            parts.append(piece)
            size += len(piece)
            if size >= least:
                break
        self.text, self.at = "".join(parts), 0
        return size > 0

    def next(self) -> str:
        """The next character that isn't blank; '' at the end."""
        while True:
            self.at = _BLANK.match(self.text, self.at).end()
            if self.at < len(self.text) or not self.more():
                return self.text[self.at:self.at + 1]

    def take(self, expected: str) -> str:
        found = self.next()
        if not found or found not in expected:
            raise ValueError(f"expected one of {expected} but found {found or 'the end'}")
        self.at += 1
        return found

    def value(self) -> tuple[object, str]:
        """The next JSON value and its text. While it is incomplete, the text at
        hand is doubled, so that a long value isn't tried again for every piece.
        A fault that isn't at the end of this text is one of the document."""
        self.next()
        while True:
            try:
                value, end = _DECODER.raw_decode(self.text, self.at)
            except json.JSONDecodeError as error:
                cut_off = error.pos > len(self.text) - 12 or error.msg.startswith("Unterminated string")
                if not cut_off or not self.more(len(self.text) - self.at):
                    raise
                continue
            if end == len(self.text) and self.text[end - 1] not in '}]"' and self.more():
                continue  # a number may go on
            text, self.at = self.text[self.at:end], end
            return value, text


def document_elements(pieces: Iterable[str]) -> Iterator[tuple[int | None, str]]:
    """(position, text) of each element of the document's ``in_network``, then
    (None, text) with its other fields. The last closing brace may be missing,
    as pieces are cut there. Raises ValueError where the text isn't JSON."""
    text, header = _Text(pieces), {}
    text.take("{")
    more = text.next() != CUT
    while more and text.next():
        name, _ = text.value()
        text.take(":")
        if name == "in_network" and text.next() == "[":
            text.take("[")
            position = 0
            while text.next() != "]":
                if position:
                    text.take(",")
                yield position, text.value()[1]
                position += 1
            text.take("]")
        else:
            header[name] = text.value()[0]
        more = bool(text.next()) and text.take("," + CUT) == ","
    yield None, json.dumps(header)


def _pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, str]]:
    """(document, text) per batch and document, with the braces put back."""
    last = None
    for batch in batches:
        rows = zip(batch.column("doc_id").to_pylist(), batch.column("value").to_pylist())
        for doc_id, run in groupby(rows, key=itemgetter(0)):
            yield doc_id, (CUT if doc_id == last else "") + CUT.join(value for _, value in run)
            last = doc_id


def _cut_documents(quarantine: bool):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def elements():
            for doc_id, run in groupby(_pieces(batches), key=itemgetter(0)):
                try:
                    for position, value in document_elements(text for _, text in run):
                        yield doc_id, position, value, None
                except ValueError as error:
                    if not quarantine:
                        raise
                    yield doc_id, None, None, str(error)

        rows, size = [], 0
        for row in chain(elements(), [None]):
            if row:
                rows.append(row)
                size += len(row[2] or "")
            if rows and (row is None or size > 4_000_000 or len(rows) == 10_000):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*rows), (pa.int64(), pa.int32(), pa.string(), pa.string()))],
                    names=["doc_id", "item_seq", "value", "problem"])
                rows, size = [], 0
    return cut


def read_large_documents(spark: SparkSession, folder: str, quarantine: bool = False) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(rate_files, rate_items, damaged) of the ``*.json.gz`` files directly in
    ``folder``: the tables that ``document_tables`` gives, without holding any
    document as a whole.

    A document that isn't valid JSON, or is empty, fails the read. With
    ``quarantine`` it is left out of both tables and stands in ``damaged``
    (doc_id, file_name, problem) instead. A field of another type than the schema
    names fails the read too, or is null with ``quarantine``.
    """
    def files(reader):
        return reader.option("pathGlobFilter", "*.json.gz").option("recursiveFileLookup", False)

    doc_id = F.xxhash64(F.col("_metadata.file_path")).alias("doc_id")
    delivered = files(spark.read.format("binaryFile")).load(folder).select(  # names and times only, no content
        doc_id, F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.file_modification_time").alias("received_at"))
    pieces = files(spark.read.option("lineSep", CUT)).text(folder).select(doc_id, "value")
    elements = stage(pieces.mapInArrow(_cut_documents(quarantine), _ELEMENTS), new_work_dir(spark, "document_elements"))

    mode = {"mode": "PERMISSIVE" if quarantine else "FAILFAST"}
    closing = delivered.join(elements.where(F.col("item_seq").isNull()), "doc_id", "left")
    damaged = closing.where(F.col("value").isNull()).select(
        "doc_id", "file_name", F.coalesce("problem", F.lit("the file is empty")).alias("problem"))
    if not quarantine and (first := damaged.first()):
        raise ValueError(f"{first['file_name']}: {first['problem']}")
    header = F.from_json("value", ", ".join(f"{c} string" for c in HEADER_COLUMNS), mode)
    headers = (closing.where(F.col("value").isNotNull()).withColumn("h", header)
               .select("doc_id", "file_name", *[f"h.{c}" for c in HEADER_COLUMNS], "received_at"))
    items = (elements.where(F.col("item_seq").isNotNull()).join(headers.select("doc_id", "received_at"), "doc_id")
             .withColumn("i", F.from_json("value", ITEM, mode)).select("doc_id", "item_seq", "i.*", "received_at"))
    return headers, items, damaged
