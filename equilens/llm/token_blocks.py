"""Token-id output: documents as separately compressed id arrays with shared context.

Short documents compress badly on their own.  Here one zstandard dictionary,
trained on the serialized ids of a bounded sample, is shared by all of them,
and each document is its own frame, so any document can be read without its
neighbours.

The format is a folder with two Parquet tables, written by Spark, so it works
on any store that Spark writes to and a lost executor leaves nothing behind:

``dictionary``
    one row: ``dictionary_sha256`` and the dictionary's ``bytes``.
``blocks``
    rows of up to ``BLOCK_DOCS`` documents or ``BLOCK_BYTES``: ``shard`` and
    ``block`` (their order is the document order), ``dictionary_sha256``,
    ``doc_ids``, ``n_tokens``, ``frame_offsets`` (one more entry than there are
    documents) and ``frames``.  Frame ``i`` is
    ``frames[frame_offsets[i]:frame_offsets[i + 1]]`` and holds the ids as
    little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import hashlib
import os
import re
import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from equilens.llm.common import mapped, rows_at_once

BLOCK_DOCS = 1024
BLOCK_BYTES = 4 << 20
#: Documents that Python gets at once.  They are encoded one by one, so more would only take memory.
BATCH_DOCS = 512
#: Documents and characters of each that the compression dictionary is trained on.
SAMPLE_DOCS = 2000
SAMPLE_CHARS = 4000
DICTIONARY_BYTES = 64 << 10
END_ID = 1
#: Texts with characters outside this range, or what may be a special token,
#: are encoded whole: only here is lower case all that tokenizers may normalise.
UNUSUAL = re.compile(r"[^\t-\r\x20-\x7e\xa1-\u012f\u0131-\u017f]|<\|")

BLOCKS_SCHEMA = (
    "shard int, block int, dictionary_sha256 string, doc_ids array<bigint>, "
    "n_tokens array<bigint>, frame_offsets array<bigint>, frames binary"
)


def _byte_symbols() -> dict[int, int]:
    """The character that byte-level vocabularies write for each byte.

    Bytes that print as themselves in Latin-1 stay; the others are numbered from 256 on.
    """
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in own]
    return {b: 256 + i for i, b in enumerate(others)}


class ChunkEncoder(dict):
    """Encodes texts with a tokenizer, remembering the ids of recent words.

    The tokenizer must ignore case, drop white space and write bytes as
    ``_byte_symbols`` does; then the ids of a text are those of its
    space-separated chunks in order, and letters alone go straight to its
    merges.  The dictionary holds the ids of chunks.  ``remember`` bounds the
    memory: chunks not seen for that many new ones are forgotten.
    """

    #: Chunks over this length are encoded each time.
    LONGEST = 48

    def __init__(self, tokenizer_file: str, remember: int = 350_000):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.merges = self.tokenizer.model
        self.symbols = _byte_symbols()
        self.older: dict[str, bytes] = {}
        self.remember = remember

    def _whole(self, text: str) -> bytes:
        return np.asarray(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def __missing__(self, chunk: str) -> bytes:
        ids = self.older.get(chunk)
        if ids is None:
            if len(chunk) > self.LONGEST:
                return self._whole(chunk)
            if chunk[-1] in ".," and chunk[:-1].isalpha():
                ids = self[chunk[:-1]] + self[chunk[-1]]  # letters and a mark after them are separate
            elif chunk.isalpha():
                written = chunk if chunk.isascii() else chunk.encode().decode("latin-1").translate(self.symbols)
                tokens = [t.id for t in self.merges.tokenize(written)]
                ids = struct.pack(f"<{len(tokens)}I", *tokens)
            else:
                ids = self._whole(chunk)
        self[chunk] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        if UNUSUAL.search(text):
            return self._whole(text)
        if len(self) > self.remember:
            self.older = dict(self)
            self.clear()
        return b"".join(map(self.__getitem__, text.lower().split()))


_encoders: dict[str, ChunkEncoder] = {}


def encoder_for(tokenizer_file: str) -> ChunkEncoder:
    """One encoder per worker process, kept between tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
    if tokenizer_file not in _encoders:
        _encoders[tokenizer_file] = ChunkEncoder(tokenizer_file)
    return _encoders[tokenizer_file]


def train_dictionary(docs: DataFrame, tokenizer_file: str, id_col: str, text_col: str) -> bytes:
    """A zstandard dictionary for id arrays, from at most ``SAMPLE_DOCS`` documents.

    Too few or too small samples give an empty dictionary, with which frames
    are plain zstandard.
    """
    sample = (
        docs.where(F.length(text_col) > 0)
        .select(F.substring(text_col, 1, SAMPLE_CHARS).alias("text"))
        .limit(SAMPLE_DOCS)
        .collect()
    )
    arrays = [a for a in map(encoder_for(tokenizer_file).encode, [r.text for r in sample]) if a]
    if len(arrays) < 16:
        return b""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, arrays).as_bytes()
    except zstandard.ZstdError:  # raised for samples without anything in common
        return b""


@dataclass(frozen=True)
class Packer:
    """Turns sorted documents of one partition into rows of ``blocks``."""

    tokenizer_file: str
    dictionary: bytes
    end_id: int = END_ID
    level: int = 3

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(self.tokenizer_file)
        shared = zstandard.ZstdCompressionDict(self.dictionary) if self.dictionary else None
        compressor = zstandard.ZstdCompressor(level=self.level, dict_data=shared)
        digest = hashlib.sha256(self.dictionary).hexdigest()
        end = np.asarray([self.end_id], dtype="<u4").tobytes()
        ids, counts, frames, held, block = [], [], [], 0, 0

        def packed() -> pa.RecordBatch:
            offsets = np.concatenate([[0], np.cumsum([len(f) for f in frames])]).tolist()
            row = {
                "shard": shard, "block": block, "dictionary_sha256": digest, "doc_ids": ids,
                "n_tokens": counts, "frame_offsets": offsets, "frames": b"".join(frames),
            }
            return pa.RecordBatch.from_pylist([row], schema=_ARROW_BLOCKS)

        shard = 0
        for batch in batches:
            shard = batch.column(2)[0].as_py() if batch.num_rows else shard
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                array = encoder.encode(text.as_py() or "") + end
                ids.append(doc_id)
                counts.append(len(array) // 4)
                frames.append(compressor.compress(array))
                held += len(frames[-1])
                if len(ids) >= BLOCK_DOCS or held >= BLOCK_BYTES:
                    yield packed()
                    ids, counts, frames, held, block = [], [], [], 0, block + 1
        if ids:
            yield packed()


_ARROW_BLOCKS = pa.schema(
    [
        ("shard", pa.int32()), ("block", pa.int32()), ("dictionary_sha256", pa.string()),
        ("doc_ids", pa.list_(pa.int64())), ("n_tokens", pa.list_(pa.int64())),
        ("frame_offsets", pa.list_(pa.int64())), ("frames", pa.binary()),
    ]
)


def write_token_blocks(
    docs: DataFrame, path: str, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text"
) -> str:
    """Write every document's ids, in ascending id order, to a new folder ``path``.

    Null texts count as empty ones; each document ends with ``END_ID``, so none
    is without ids.  Null ids come first; rows with the same id are ordered by
    their text.  An empty table gives a folder without blocks.
    """
    spark = docs.sparkSession
    dictionary = train_dictionary(docs, tokenizer_file, id_col, text_col)
    digest = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame(
        [(digest, bytearray(dictionary))], "dictionary_sha256 string, bytes binary"
    ).write.parquet(f"{path}/dictionary")
    by_text = F.xxhash64(F.col(text_col))
    ordered = (
        docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), by_text.alias("tie"))
        .repartitionByRange("doc_id", "tie")
        .sortWithinPartitions("doc_id", "tie", "text")
        .select("doc_id", "text", F.spark_partition_id().alias("shard"))
    )
    with rows_at_once(spark, BATCH_DOCS):
        ordered.transform(mapped, Packer(tokenizer_file, dictionary), BLOCKS_SCHEMA).write.parquet(f"{path}/blocks")
    return path


@dataclass(frozen=True)
class Unpacker:
    """Reads the frames of ``blocks`` rows back: one row per document."""

    dictionary: bytes

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = zstandard.ZstdCompressionDict(self.dictionary) if self.dictionary else None
        reader = zstandard.ZstdDecompressor(dict_data=shared)
        digest = hashlib.sha256(self.dictionary).hexdigest()
        for batch in batches:
            for row in range(batch.num_rows):
                block = {name: batch.column(name)[row] for name in batch.schema.names}
                if block["dictionary_sha256"].as_py() != digest:
                    raise ValueError("the blocks were written with another dictionary")
                frames, offsets = memoryview(block["frames"].as_buffer()), block["frame_offsets"].as_py()
                sizes, sums = [], []
                for start, stop in zip(offsets, offsets[1:], strict=False):
                    array = reader.decompress(frames[start:stop])
                    sizes.append(len(array) // 4)
                    sums.append(zlib.crc32(array))
                n = len(sizes)
                before = np.cumsum([0, *sizes[:-1]]).astype("int64") if n else np.zeros(0, "int64")
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([block["shard"].as_py()] * n, pa.int32()),
                        pa.array([block["block"].as_py()] * n, pa.int32()),
                        pa.array(block["doc_ids"].as_py(), pa.int64()),
                        pa.array(before), pa.array(sizes, pa.int64()), pa.array(sums, pa.int64()),
                    ],
                    names=["shard", "block", "doc_id", "before", "n_tokens", "ids_crc32"],
                )


def read_dictionary(spark: SparkSession, path: str) -> bytes:
    return bytes(spark.read.parquet(f"{path}/dictionary").first()["bytes"])


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a folder, from its frames: place, size and checksum.

    ``start`` is the number of ids of all documents before it.  It is summed in
    two steps, over the blocks of a shard and over the shards, so no task sees
    more than one row a block of one shard, or one row a shard.
    """
    blocks = spark.read.schema(BLOCKS_SCHEMA).parquet(f"{path}/blocks")
    sizes = blocks.select(
        "shard", "block", F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, n: a + n).alias("size")
    )
    earlier = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    shards = sizes.groupBy("shard").agg(F.sum("size").alias("size"))
    shards = shards.select(
        "shard", F.coalesce(F.sum("size").over(earlier(Window.orderBy("shard"))), F.lit(0)).alias("shard_start")
    )
    in_shard = earlier(Window.partitionBy("shard").orderBy("block"))
    places = (
        sizes.select("shard", "block", F.coalesce(F.sum("size").over(in_shard), F.lit(0)).alias("block_start"))
        .join(shards, "shard")
        .select("shard", "block", (F.col("shard_start") + F.col("block_start")).alias("place"))
    )
    unpacked = blocks.transform(
            mapped,
        Unpacker(read_dictionary(spark, path)),
        "shard int, block int, doc_id bigint, before bigint, n_tokens bigint, ids_crc32 bigint",
    )
    return unpacked.join(places, ["shard", "block"]).select(
        "doc_id", (F.col("place") + F.col("before")).alias("start"), "n_tokens", "ids_crc32"
    )


def read_document_ids(spark: SparkSession, path: str, doc_id: int) -> list[np.ndarray]:
    """The id arrays stored under one document id, decompressing only their frames."""
    dictionary = read_dictionary(spark, path)
    shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    reader = zstandard.ZstdDecompressor(dict_data=shared)
    blocks = spark.read.schema(BLOCKS_SCHEMA).parquet(f"{path}/blocks")
    found = blocks.where(F.array_contains("doc_ids", F.lit(doc_id).cast("long"))).select(
        F.explode(
            F.filter(
                F.transform(
                    "doc_ids",
                    lambda d, i: F.when(
                        d == doc_id,
                        F.substring(
                            F.col("frames"),
                            (F.get("frame_offsets", i) + 1).cast("int"),
                            (F.get("frame_offsets", i + 1) - F.get("frame_offsets", i)).cast("int"),
                        ),
                    ),
                ),
                lambda frame: frame.isNotNull(),
            )
        ).alias("frame")
    )
    return [np.frombuffer(reader.decompress(bytes(r.frame)), dtype="<u4") for r in found.collect()]
