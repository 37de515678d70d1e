"""Pack tokenised documents into training windows of a fixed length.

Sum-of-squares online packing: a window's level is the number of ids in it,
and a level array counts the partly filled windows at each level. A document
goes into the window whose level, once raised by the document's length, leaves
the least sum of squared counts. That keeps the levels varied, so that most
documents soon find a window they fill exactly.

* A document at least as long as a window first fills whole windows; the
  method places what is left of it.
* Each task packs the documents it reads, in one pass and without a shuffle.
  Its memory holds the partly filled windows only.
* The windows still open at the end are joined and cut anew into full ones.
  The last few ids (fewer than one window) form windows whose lengths are
  powers of two, which need no padding.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession

from ratelens.llm.tokens import read_vocabulary, text_encoder, tokenizer_path
from ratelens.sources.tables import read_table

PIECES = ("doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
          "sequence_id bigint, offset bigint, sequence_length bigint")
VOCABULARY = "word_bpe_49k.json"
END_ID = 1


class LevelPacker:
    """Sum-of-squares placement of pieces into windows of ``capacity`` ids.

    A piece is (document, start, ids as bytes, ids of the document). Windows
    are handed out as lists of pieces once they are full, or by ``close``.
    """

    def __init__(self, capacity: int) -> None:
        import numpy as np

        self.capacity = capacity
        self.counts = np.zeros(capacity + 1, dtype=np.int64)  # partly filled windows per level
        self.open: list[list[list[tuple]]] = [[] for _ in range(capacity)]

    def place(self, piece: tuple) -> list[tuple] | None:
        """Put a piece shorter than a window where it raises the sum of
        squares least (the fullest such window on ties); return the window if
        that fills it."""
        size = len(piece[2]) // 4
        counts, top = self.counts, self.capacity - size
        # Moving a window from level h to h + size changes the sum by 2 * (1 + counts[h + size] - counts[h]);
        # a new window adds 2 * counts[size] + 1, a window that becomes full takes away 2 * counts[h] - 1.
        change = 2 * (counts[size:] - counts[:top + 1]) + 2
        change[0] = 2 * counts[size] + 1
        change[top] = 1 - 2 * counts[top]
        change[1:][counts[1:top + 1] == 0] = 1 << 40
        level = top - int(change[::-1].argmin())
        window = self.open[level].pop() if level else []
        window.append(piece)
        if level:
            counts[level] -= 1
        if level == top:
            return window
        counts[level + size] += 1
        self.open[level + size].append(window)
        return None

    def close(self) -> Iterator[list[tuple]]:
        """The open windows' pieces, cut anew into full windows, then into
        windows whose lengths are powers of two."""
        pieces = [piece for level in reversed(self.open) for window in level for piece in window]
        left = sum(len(piece[2]) for piece in pieces) // 4
        window, room = [], 0
        for document, start, ids, total in pieces:
            while ids:
                if not room:
                    room = self.capacity if left >= self.capacity else 1 << (left.bit_length() - 1)
                    left -= room
                part, ids = ids[:4 * room], ids[4 * room:]
                window.append((document, start, part, total))
                start += len(part) // 4
                room -= len(part) // 4
                if not room:
                    yield window
                    window = []


def pack_documents(documents: Iterable[tuple[int | None, bytes]], capacity: int) -> Iterator[list[tuple]]:
    """Windows (lists of pieces) for documents given as (id, ids as bytes)."""
    packer, step = LevelPacker(capacity), 4 * capacity
    for document, ids in documents:
        total = len(ids) // 4
        whole = len(ids) - len(ids) % step
        for at in range(0, whole, step):
            yield [(document, at // 4, ids[at:at + step], total)]
        if whole < len(ids) and (full := packer.place((document, whole // 4, ids[whole:], total))):
            yield full
    yield from packer.close()


def pack_texts(docs: DataFrame, vocabulary_path: str, end_id: int, capacity: int = 2048,
               with_ids: bool = False) -> DataFrame:
    """Tokenise ``docs`` (doc_id, text; other columns are ignored) and pack them.

    Each document is its text's ids followed by ``end_id``; a null or empty
    text is ``end_id`` alone. Repeated rows are separate documents. Returns
    one row per piece: ``doc_id``, ``start`` (the document's ids before the
    piece), ``length``, ``ids_crc32`` of the piece's ids as little-endian
    unsigned 32-bit integers, ``doc_tokens``, ``sequence_id``, ``offset`` in
    that window, ``sequence_length`` (ids in the window; pad to ``capacity``
    unless it is a power of two) and, if ``with_ids``, the ``ids`` as bytes.
    An empty table gives no rows.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))
    end = end_id.to_bytes(4, "little")

    def pack(batches):
        import pyarrow as pa
        from pyspark import TaskContext

        encoder = text_encoder(vocabulary.value)
        first = TaskContext.get().partitionId() << 33

        def encoded():
            for batch in batches:
                for row in range(0, batch.num_rows, 500):
                    part = batch.slice(row, 500)
                    for document, ids in zip(part.column(0).to_pylist(), encoder.encode_all(part.column(1).to_pylist())):
                        yield document, ids + end

        def table(rows):
            names = [field.split()[0] for field in schema.split(", ")]
            kinds = [pa.int64()] * 8 + [pa.binary()] * with_ids
            return pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names=names)

        rows = []
        for number, window in enumerate(pack_documents(encoded(), capacity)):
            offset, length = 0, sum(len(piece[2]) for piece in window) // 4
            for document, start, ids, total in window:
                row = (document, start, len(ids) // 4, zlib.crc32(ids), total, first + number, offset, length)
                rows.append(row + (ids,) if with_ids else row)
                offset += len(ids) // 4
            if len(rows) >= 5000:
                yield table(rows)
                rows = []
        if rows:
            yield table(rows)

    schema = PIECES + ", ids binary" * with_ids
    return docs.select("doc_id", "text").mapInArrow(pack, schema)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into windows of 2048 ids."""
    return pack_texts(read_table(spark, data_dir, "documents"), tokenizer_path(VOCABULARY), END_ID)
