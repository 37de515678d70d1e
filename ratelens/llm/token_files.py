"""A corpus of token ids in files, with document boundaries in near-minimal space.

The ids of all documents lie one after another in ascending ``doc_id`` order.
The files are Parquet; each row is a block of about a million ids:

==================  ========================================================
``part``, ``block``  place of the block: blocks are in order of both
``documents``        number of documents in the block
``tokens``           number of ids in the block
``width``            bytes per id: 2 while the vocabulary has at most 65,536 ids
``ids``              the ids, little-endian
``ends``             where each document ends in the block, Elias-Fano encoded
``null_ids``         documents without an id, which come first
``first_id``         the least ``doc_id``
``doc_ids``          the other ids less ``first_id``, Elias-Fano encoded
==================  ========================================================

An Elias-Fano sequence of n rising numbers below u takes about 2 + log2(u / n)
bits for each, and any one of them is found by a select on its upper bits, so
no table of 64-bit offsets is needed.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratelens.llm.tokens import read_vocabulary, text_encoder, tokenizer_path
from ratelens.session import new_work_dir
from ratelens.sources.tables import read_table

BLOCKS = ("part bigint, block bigint, documents bigint, tokens bigint, width int, ids binary, ends binary, "
          "null_ids bigint, first_id bigint, doc_ids binary")
DOCUMENTS = "part bigint, block bigint, doc_id bigint, offset bigint, n_tokens bigint, ids_crc32 bigint"
VOCABULARY = "byte_bpe_50k.json"
END_ID = 0


class EliasFano:
    """A non-decreasing sequence of non-negative integers below 2**63.

    The low bits of each number are stored as they are. The rest is stored in
    unary: bit ``high(i) + i`` is set for the i-th number. ``select`` finds the
    i-th set bit from the number of set bits before each group of 64 bytes.
    """

    GROUP = 64

    def __init__(self, data: bytes) -> None:
        import numpy as np

        self.count, self.low_bits = (int(x) for x in np.frombuffer(data, "<u8", 2))
        low_bytes = (self.count * self.low_bits + 7) // 8
        self._low = np.frombuffer(data, np.uint8, low_bytes, 16)
        self._high = np.frombuffer(data, np.uint8, -1, 16 + low_bytes)
        ones = np.bitwise_count(self._high).astype(np.int64)
        self._before = np.concatenate([[0], np.cumsum(np.add.reduceat(ones, range(0, len(ones), self.GROUP)))]) \
            if len(ones) else np.zeros(1, np.int64)

    @staticmethod
    def encode(values) -> bytes:
        """Bytes of the sequence: its length, the number of low bits, low bits, upper bits."""
        import numpy as np

        values = np.asarray(values, dtype=np.uint64)
        n = len(values)
        low_bits = max(0, (int(values[-1]) // n).bit_length() - 1) if n else 0
        shifts = np.arange(low_bits, dtype=np.uint64)
        low = ((values[:, None] >> shifts) & np.uint64(1)).astype(np.uint8)
        at = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        high = np.zeros(int(at[-1]) + 1 if n else 0, np.uint8)
        high[at] = 1
        return (np.array([n, low_bits], "<u8").tobytes() + np.packbits(low, bitorder="little").tobytes()
                + np.packbits(high, bitorder="little").tobytes())

    def select(self, i: int) -> int:
        """The i-th number (from 0), without decoding the others."""
        import numpy as np

        group = int(np.searchsorted(self._before, i, side="right")) - 1
        bits = np.unpackbits(self._high[group * self.GROUP:(group + 1) * self.GROUP], bitorder="little")
        at = int(np.flatnonzero(bits)[i - self._before[group]]) + group * self.GROUP * 8
        first = i * self.low_bits
        packed = int.from_bytes(self._low[first // 8:(first + self.low_bits + 7) // 8].tobytes(), "little")
        return (at - i) << self.low_bits | packed >> first % 8 & (1 << self.low_bits) - 1

    def all(self):
        """All numbers, as an array of 64-bit integers."""
        import numpy as np

        at = np.flatnonzero(np.unpackbits(self._high, bitorder="little"))[:self.count] - np.arange(self.count)
        bits = np.unpackbits(self._low, bitorder="little", count=self.count * self.low_bits)
        weights = np.int64(1) << np.arange(self.low_bits, dtype=np.int64)
        return (at << self.low_bits) + bits.reshape(self.count, self.low_bits) @ weights


def write_token_files(docs: DataFrame, path: str, vocabulary_path: str, end_id: int,
                      vocabulary_size: int = 65_536, block_tokens: int = 1_000_000) -> None:
    """Tokenise ``docs`` (doc_id, text; other columns are ignored) and write
    the files to ``path``, which must not exist.

    Each document is its text's ids followed by ``end_id``; a null or empty
    text is ``end_id`` alone. Documents without a ``doc_id`` come first, and
    rows that share one stay separate documents next to each other. A block
    holds whole documents and ends with the one that takes it past
    ``block_tokens``. An empty table gives files without rows.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))
    width = 2 if vocabulary_size <= 65_536 else 4
    end = end_id.to_bytes(width, "little")

    def encode(batches):
        import numpy as np
        import pyarrow as pa
        from pyspark import TaskContext

        encoder, part, block = text_encoder(vocabulary.value), TaskContext.get().partitionId(), 0
        ids, ends, names, size = [], [], [], 0

        def row():
            known = [name for name in names if name is not None]
            first = known[0] if known else None
            values = [part, block, len(names), size, width, b"".join(ids), EliasFano.encode(ends),
                      len(names) - len(known), first, EliasFano.encode([name - first for name in known])]
            return pa.RecordBatch.from_arrays(
                [pa.array([v], k) for v, k in zip(values, [*[pa.int64()] * 4, pa.int32(), pa.binary(), pa.binary(),
                                                          pa.int64(), pa.int64(), pa.binary()])],
                names=[field.split()[0] for field in BLOCKS.split(", ")])

        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                piece = batch.slice(at, 500)
                for name, encoded in zip(piece.column(0).to_pylist(), encoder.encode_all(piece.column(1).to_pylist())):
                    ids.append(np.frombuffer(encoded, "<u4").astype(f"<u{width}").tobytes() + end)
                    size += len(ids[-1]) // width
                    ends.append(size)
                    names.append(name)
                    if size >= block_tokens:
                        yield row()
                        ids, ends, names, size, block = [], [], [], 0, block + 1
        if names:
            yield row()

    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(encode, BLOCKS).write.option("compression", "zstd").parquet(path))


def read_token_files(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """One row per document of the files: ``doc_id``, ``start`` (ids of all
    documents before it), ``n_tokens``, ``ids_crc32`` of its ids as
    little-endian unsigned 32-bit integers and, if ``with_ids``, the ``ids``
    as such bytes."""
    blocks = spark.read.schema(BLOCKS).parquet(path)
    # Where each part and block begins: first over parts (as many as the writing tasks), then within each part.
    def tokens_before(window):
        return F.coalesce(F.sum("tokens").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    parts = blocks.groupBy("part").agg(F.sum("tokens").alias("tokens")).select(
        "part", tokens_before(Window.orderBy("part")).alias("_part_start"))
    starts = blocks.select(
        "part", "block", tokens_before(Window.partitionBy("part").orderBy("block")).alias("_block_start"))

    def decode(batches):
        import numpy as np
        import pyarrow as pa

        for batch in batches:
            for row in range(batch.num_rows):
                part, block, n, _, width, ids, ends, nulls, first, names = (
                    column[row].as_py() for column in batch.columns)
                ids = np.frombuffer(ids, f"<u{width}").astype("<u4")
                ends = EliasFano(ends).all()
                begins = np.concatenate([[0], ends[:-1]])
                own = [ids[a:b].tobytes() for a, b in zip(begins, ends)]
                names = [None] * nulls + [first + x for x in EliasFano(names).all().tolist()]
                columns = [[part] * n, [block] * n, names, begins, ends - begins, [zlib.crc32(x) for x in own]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in columns] + [pa.array(own, pa.binary())] * with_ids,
                    names=[field.split()[0] for field in schema.split(", ")])

    schema = DOCUMENTS + ", ids binary" * with_ids
    return (blocks.mapInArrow(decode, schema).join(starts, ["part", "block"]).join(parts, "part")
            .withColumn("start", F.col("_part_start") + F.col("_block_start") + F.col("offset"))
            .select("doc_id", "start", "n_tokens", "ids_crc32", *["ids"] * with_ids))


def tokenized_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' ids to files in the work folder and read them back."""
    path = new_work_dir(spark, "token_files")
    write_token_files(read_table(spark, data_dir, "documents"), path, tokenizer_path(VOCABULARY), END_ID)
    return read_token_files(spark, path)
