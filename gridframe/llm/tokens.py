"""Token ids of documents in compact files with access to single documents.

A store is a Parquet table of blocks.  A block holds consecutive documents: the
hash of the dictionary, an offset index, then one zstandard frame per document,
all compressed with a shared dictionary that was trained on id arrays.  Reading a
document takes its block's index and one short frame.

Block layout, little-endian: 8 bytes dictionary hash, 4 bytes document count n,
n + 1 offsets of 4 bytes into the frames, the frames.  A frame holds a document's
ids as unsigned integers of ``ID_BYTES`` bytes.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gridframe.llm.common import read, saved
from gridframe.session import checkpoint_dir

ID_BYTES = 2
BLOCK_BYTES = 1 << 20
DICTIONARY_BYTES = 64 * 1024
#: Documents that the dictionary is trained on, at most.
SAMPLE = 2000
#: How byte-level vocabularies write a space and a line feed.
WRITTEN = {" ": "\u0120", "\n": "\u010a"}
#: A single space between other characters always begins a new token.
GAP = re.compile(r"(?<=\S) (?=\S)")


class Encoder:
    """Encodes texts piece by piece, so that frequent words are looked up, not encoded again."""

    def __init__(self, path: str, most: int = 1_200_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer, self.known, self.most = Tokenizer.from_file(path), {}, most
        self.marks = dict(zip(",.", self.ids([",", "."])))
        vocabulary = self.tokenizer.get_vocab()
        self.opens = {mark: np.zeros(max(vocabulary.values()) + 1, bool) for mark in WRITTEN}
        for token, i in vocabulary.items():
            for mark, written in WRITTEN.items():
                self.opens[mark][i] = token[0] == written

    def ids(self, pieces: list[str]) -> list[bytes]:
        done = self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
        return [np.array(e.ids, f"<u{ID_BYTES}").tobytes() for e in done]

    def words(self, words: list[str], mark: str, together: int = 100) -> list[bytes]:
        """The ids of each word of letters alone, after a space or line feed.  One call
        takes many words; a token that starts with the mark starts the next word."""
        lines = ["".join([mark + w for w in words[i : i + together]]) for i in range(0, len(words), together)]
        if not lines:
            return []
        ids = np.concatenate([e.ids for e in self.tokenizer.encode_batch_fast(lines, add_special_tokens=False)])
        data = ids.astype(f"<u{ID_BYTES}").tobytes()
        cuts = [*(np.flatnonzero(self.opens[mark][ids]) * ID_BYTES).tolist(), len(data)]
        return [data[i:j] for i, j in zip(cuts, cuts[1:])]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as bytes.

        Texts are cut before single spaces, which are dropped, and single line
        feeds, which are kept.  Where white space meets white space a cut could part
        a token, so such texts are cut at spaces between other characters only.
        """
        if len(self.known) > self.most:
            self.known.clear()
        split = [t.replace("\n", " \n").split(" ") for t in texts]
        new = {p for p in set().union(*split) if p not in self.known}
        if unsafe := {p for p in new if not (q := p.removeprefix("\n")) or q.strip() != q}:
            split = [s if unsafe.isdisjoint(s) else GAP.split(t) for s, t in zip(split, texts)]
            new = {p for p in set().union(*(s[1:] for s in split)) if p not in self.known}
        # A comma or full stop after a letter is a token of its own.
        ended = [p for p in new if p[-1] in ",." and p[-2:-1].isalpha()]
        spaced, lines, other = [], [], []
        for p in new.difference(ended).union(p[:-1] for p in ended if p[:-1] not in self.known):
            (spaced if p.isalpha() else lines if p[0] == "\n" and p[1:].isalpha() else other).append(p)
        self.known.update(zip(spaced, self.words(spaced, " ")))
        self.known.update(zip(lines, self.words([p[1:] for p in lines], "\n")))
        self.known.update(zip(other, self.ids([p if p[0] == "\n" else " " + p for p in other])))
        self.known.update([(p, self.known[p[:-1]] + self.marks[p[-1]]) for p in ended])
        first = self.ids([s[0] for s in split])
        return [a + b"".join(map(self.known.__getitem__, s[1:])) for a, s in zip(first, split)]


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """One encoder per worker process, which keeps its words from task to task."""
    return Encoder(path)


def runs(batch: pa.RecordBatch, characters: int = 1 << 20):
    """(first row, texts) of slices of about so many characters; null is empty."""
    texts, start, size = [], 0, 0
    for i, text in enumerate(batch.column("text")):
        texts.append(text.as_py() or "")
        size += len(texts[-1])
        if size > characters or i == len(batch) - 1:
            yield start, texts
            texts, start, size = [], i + 1, 0


def encoded(docs: DataFrame, tokenizer: str, end: int, dictionary: bytes | None) -> DataFrame:
    """(id, tokens, frame) of every row of (id, text); the frame is compressed if a dictionary is given."""
    stop = end.to_bytes(ID_BYTES, "little")

    def run(batches):
        pack = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary)).compress if dictionary else bytes
        for batch in batches:
            for start, texts in runs(batch):
                ids = [e + stop for e in encoder(tokenizer).encode(texts)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, len(ids)), pa.array([len(i) // ID_BYTES for i in ids]),
                     pa.array([pack(i) for i in ids], pa.binary())], ["id", "tokens", "frame"])

    return docs.mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, tokens long, frame binary")


def train(docs: DataFrame, tokenizer: str, end: int, sample: int = SAMPLE) -> bytes:
    """A dictionary from the id arrays of up to ``sample`` documents, lowest id hash first."""
    chosen = docs.select("id").orderBy(F.xxhash64("id"), "id").limit(sample).distinct()
    arrays = [bytes(r.frame) for r in encoded(docs.join(chosen, "id"), tokenizer, end, None)
              .select(F.substring("frame", 1, 16 * 1024).alias("frame")).collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, arrays).as_bytes()
    except zstandard.ZstdError:  # too few or too small arrays: any content serves as a dictionary
        return b"".join(arrays)[:DICTIONARY_BYTES] or b"\0" * 8


def block(frames: list[bytes], dictionary: bytes) -> bytes:
    offsets = np.cumsum([0, *map(len, frames)]).astype("<u4")
    return struct.pack("<QI", xxhash.xxh64_intdigest(dictionary), len(frames)) + offsets.tobytes() + b"".join(frames)


def document(data: bytes, i: int, dictionary: bytes, unpack: zstandard.ZstdDecompressor) -> np.ndarray:
    """The ids of document ``i`` of a block."""
    mark, n = struct.unpack_from("<QI", data)
    if mark != xxhash.xxh64_intdigest(dictionary):
        raise ValueError("the block was written with another dictionary")
    start, stop = struct.unpack_from("<2I", data, 12 + 4 * i)
    base = 12 + 4 * (n + 1)
    return np.frombuffer(unpack.decompress(data[base + start : base + stop]), f"<u{ID_BYTES}")


def write(docs: DataFrame, path: str, tokenizer: str, end: int = 0, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write all documents in ascending id order, null ids first, to a new folder.

    Each ends with the id ``end``; a null text is empty.  Repeated rows are kept;
    other columns are ignored.  ``path``/dictionary holds the shared dictionary.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    dictionary = train(docs, tokenizer, end)
    rows = saved(encoded(docs, tokenizer, end, dictionary), "frames")

    def pack(batches):
        ids, tokens, frames, size, number, part = [], [], [], 0, 0, None

        def row():
            return pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "block": pa.array([number], pa.int32()), "tokens": [sum(tokens)],
                "ids": pa.array([ids], pa.list_(kind)), "data": pa.array([block(frames, dictionary)], pa.binary())})

        for batch in batches:
            kind = batch.column("id").type
            for i, n, frame, part in zip(*(c.to_pylist() for c in batch.columns)):
                ids.append(i), tokens.append(n), frames.append(frame)
                size += len(frame)
                if size >= BLOCK_BYTES:
                    yield row()
                    ids, tokens, frames, size, number = [], [], [], 0, number + 1
        if ids:
            yield row()

    kind = rows.schema["id"].dataType.simpleString()
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id").withColumn("part", F.spark_partition_id())
    ordered.mapInArrow(pack, f"part int, block int, tokens long, ids array<{kind}>, data binary").write.option(
        "compression", "none").parquet(f"{path}/blocks")
    docs.sparkSession.createDataFrame([(bytearray(dictionary),)], "dictionary binary").write.parquet(f"{path}/dictionary")


def read_back(spark: SparkSession, path: str) -> DataFrame:
    """(id, start, n_tokens, ids_crc32) of every document in the files of ``path``.

    ``start`` counts the ids of all documents before it; the checksum is that of
    the ids as little-endian unsigned 32-bit integers.
    """
    dictionary = bytes(spark.read.parquet(f"{path}/dictionary").first().dictionary)
    blocks = spark.read.parquet(f"{path}/blocks")
    parts = blocks.groupBy("part").agg(F.sum("tokens").alias("tokens"))
    parts = parts.select("part", F.coalesce(F.sum("tokens").over(Window.orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0)).alias("base"))
    within = F.coalesce(F.sum("tokens").over(Window.partitionBy("part").orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0))
    bases = blocks.select("part", "block", within.alias("within")).join(parts, "part").select(
        "part", "block", (F.col("base") + F.col("within")).alias("base"))

    def run(batches):
        unpack = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        for batch in batches:
            for part, number, ids, data in zip(*(batch.column(c) for c in ("part", "block", "ids", "data"))):
                data = data.as_py()
                arrays = [document(data, i, dictionary, unpack) for i in range(len(ids))]
                sizes = np.array([len(a) for a in arrays])
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([part.as_py()] * len(ids), pa.int32()), "block": pa.array([number.as_py()] * len(ids), pa.int32()),
                    "id": ids.values, "offset": np.cumsum(sizes) - sizes, "n_tokens": sizes,
                    "ids_crc32": [zlib.crc32(a.astype("<u4").tobytes()) for a in arrays]})

    kind = blocks.schema["ids"].dataType.elementType.simpleString()
    found = blocks.select("part", "block", "ids", "data").mapInArrow(
        run, f"part int, block int, id {kind}, offset long, n_tokens long, ids_crc32 long")
    return found.join(bases, ["part", "block"]).select(
        "id", (F.col("base") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode all documents, write the id files and return what they hold per document."""
    path = f"{checkpoint_dir(spark)}/tables/tokens-{uuid.uuid4().hex}"
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write(read(spark, data_dir, "documents"), path, tokenizer)
    return read_back(spark, path).withColumnRenamed("id", "doc_id")
