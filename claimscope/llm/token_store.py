"""Token ids in compact binary shards, with quick access to single short documents.

A shard holds a header (magic bytes, SHA-256 of the shared dictionary, bytes per
id), one zstandard frame per document, and an index: document ids,
frame offsets and id counts. All frames use one dictionary, trained on
serialized id arrays, because short documents hardly compress alone.
"""

from __future__ import annotations

import hashlib
import os
import struct
import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimscope.llm.tokens import REMEMBERED_WORDS, encoder
from claimscope.llm.words import text_slices
from claimscope.sources.files import file_at

MAGIC, NULL_ID = b"TOKENS01", -(1 << 63)
_HEADER, _FOOTER = "<8s32sQ", "<QQ8s"
#: The dictionary is trained on texts of so many characters altogether, none longer than so many.
TRAINING_CHARS, LONGEST_SAMPLE, DICTIONARY_BYTES = 3 << 20, 16_384, 64 << 10
#: Texts are encoded in slices of so many bytes and at most so many texts, as each slice looks up its distinct words once.
SLICE_BYTES, SLICE_TEXTS = 4 << 20, 2048


def _width(tokenizer_file: str) -> int:
    from tokenizers import Tokenizer

    return 2 if Tokenizer.from_file(tokenizer_file).get_vocab_size() <= 1 << 16 else 4


def _sample(docs: DataFrame) -> list[str]:
    """Texts of about ``TRAINING_CHARS`` characters, or all that are short enough. Each partition offers no more than that, and only as many are fetched as needed."""
    def offer(batches):
        left = TRAINING_CHARS
        for batch in batches:
            texts = []
            for text in batch.column(0).to_pylist():
                if left > 0:
                    texts.append(text)
                    left -= len(text)
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], names=["text"])
            if left <= 0:
                return

    texts, left = [], TRAINING_CHARS
    for row in docs.where(F.length("text").between(1, LONGEST_SAMPLE)).select("text").mapInArrow(offer, "text string").toLocalIterator():
        texts.append(row[0])
        left -= len(row[0])
        if left <= 0:
            break
    return texts


def train_dictionary(docs: DataFrame, tokenizer_file: str, end_id: int, width: int) -> bytes:
    """A dictionary from a bounded sample of short texts. Where they are too few to train on, their ids themselves serve as one."""
    import zstandard

    samples = [np.append(np.frombuffer(x, "<u4"), end_id).astype(f"<u{width}").tobytes() for x in encoder(tokenizer_file).encode_all(_sample(docs))]
    try:
        return zstandard.train_dictionary(min(DICTIONARY_BYTES, sum(map(len, samples)) // 10), samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(samples)[-DICTIONARY_BYTES:]


def _codec(dictionary: bytes) -> dict:
    import zstandard

    return {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}


def write_shards(docs: DataFrame, folder: str, tokenizer_file: str | None = None, end_id: int = 0,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode whole texts, append ``end_id`` to each, and write shards under ``folder`` in ascending id order.

    Returns the manifest, also written there: (shard, path, documents, ids),
    one row per shard. A task that runs twice writes two files, and only the one whose
    row was committed is listed. Null texts are empty; rows with a null id come first.
    """
    import zstandard

    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    spark, width = docs.sparkSession, _width(path)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    dictionary = train_dictionary(rows, path, end_id, width)
    system, root = file_at(folder)
    system.create_dir(root, recursive=True)
    with system.open_output_stream(f"{root}/dictionary") as out:
        out.write(dictionary)
    end = np.array([end_id], "<u4").tobytes()
    digest = hashlib.sha256(dictionary).digest()

    def write(batches):
        compressor = zstandard.ZstdCompressor(level=3, **_codec(dictionary))
        name, shard, out = f"{uuid.uuid4().hex}.tokens", None, None
        system, root = file_at(folder)
        keys, sizes, counts = [], [], []
        for batch in batches:
            if out is None and len(batch):
                shard, out = batch.column(2)[0].as_py(), system.open_output_stream(f"{root}/{name}")
                out.write(struct.pack(_HEADER, MAGIC, digest, width))
            keys += [NULL_ID if k is None else k for k in batch.column(0).to_pylist()]
            for low, high, _, _ in text_slices(batch.column(1), SLICE_BYTES, SLICE_TEXTS):
                for ids in encoder(path, REMEMBERED_WORDS, SLICE_TEXTS).encode_all(batch.column(1).slice(low, high - low).to_pylist()):
                    frame = compressor.compress(np.frombuffer(ids + end, "<u4").astype(f"<u{width}").tobytes())
                    out.write(frame)
                    sizes.append(len(frame))
                    counts.append(len(ids) // 4 + 1)
        if out is not None:
            offsets = struct.calcsize(_HEADER) + np.concatenate([[0], np.cumsum(sizes)])
            out.write(np.array(keys, "<i8").tobytes() + offsets.astype("<u8").tobytes() + np.array(counts, "<u8").tobytes())
            out.write(struct.pack(_FOOTER, int(offsets[-1]), len(keys), MAGIC))
            out.close()
            yield pa.RecordBatch.from_pydict({"shard": pa.array([shard], pa.int32()), "path": [f"{folder}/{name}"], "documents": [len(keys)], "ids": [sum(counts)]})

    ordered = rows.repartitionByRange("id").sortWithinPartitions("id").withColumn("part", F.spark_partition_id())
    manifest = ordered.mapInArrow(write, "shard int, path string, documents long, ids long")
    manifest.write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


class ShardReader:
    """One shard's documents by position or id, each read and decompressed alone."""

    def __init__(self, path: str, dictionary: bytes):
        import zstandard

        system, name = file_at(path)
        self._file = system.open_input_file(name)
        size = self._file.size()
        magic, digest, self._width = struct.unpack(_HEADER, self._file.read_at(struct.calcsize(_HEADER), 0))
        index, count, tail = struct.unpack(_FOOTER, self._file.read_at(struct.calcsize(_FOOTER), size - struct.calcsize(_FOOTER)))
        if magic != MAGIC or tail != MAGIC or digest != hashlib.sha256(dictionary).digest():
            raise ValueError(f"{path} is no complete token shard, or belongs to another dictionary")
        numbers = np.frombuffer(self._file.read_at(8 * (3 * count + 1), index), "<i8")
        self.keys, self._offsets, self.counts = numbers[:count], numbers[count : 2 * count + 1], numbers[2 * count + 1 :]
        self._decompressor = zstandard.ZstdDecompressor(**_codec(dictionary))

    def ids(self, position: int) -> np.ndarray:
        """The ids of the document at ``position``, as unsigned 32-bit integers."""
        begin, end = self._offsets[position : position + 2].tolist()
        frame = self._file.read_at(end - begin, begin)
        return np.frombuffer(self._decompressor.decompress(frame), f"<u{self._width}").astype("<u4")

    def find(self, key: int) -> np.ndarray | None:
        position = int(np.searchsorted(self.keys, key))
        return self.ids(position) if position < len(self.keys) and self.keys[position] == key else None


def read_dictionary(folder: str) -> bytes:
    system, root = file_at(folder)
    with system.open_input_file(f"{root}/dictionary") as f:
        return f.read()


def read_shards(spark: SparkSession, folder: str) -> DataFrame:
    """(id, start, ids) of every document in the shards that the manifest lists: ``start`` counts the ids of all documents before it, ``ids`` are little-endian unsigned 32-bit integers."""
    dictionary = read_dictionary(folder)
    before = F.coalesce(F.sum("ids").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shards = spark.read.parquet(f"{folder}/manifest").select("shard", "path", before.alias("start"))  # one small row per shard

    def read(batches):
        for batch in batches:
            for path, start in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                shard = ShardReader(path, dictionary)
                starts = start + np.concatenate([[0], np.cumsum(shard.counts)])
                for low in range(0, len(shard.keys), 512):
                    places = range(low, min(low + 512, len(shard.keys)))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([None if k == NULL_ID else k for k in shard.keys[low : low + 512].tolist()], pa.int64()),
                         pa.array(starts[places.start : places.stop]), pa.array([shard.ids(k).tobytes() for k in places], pa.binary())], names=["id", "start", "ids"])

    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return shards.repartition(tasks, "shard").mapInArrow(read, T.StructType([
        T.StructField("id", T.LongType()), T.StructField("start", T.LongType()), T.StructField("ids", T.BinaryType())]))
