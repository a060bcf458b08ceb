"""Near-duplicate texts by SimHash fingerprints, joined through Golay-code keys.

A 64-bit fingerprint is cut into segments of 23, 23 and 18 bits.  The perfect
Golay code maps each 23-bit word to the one codeword within three bits, so words
that differ in a bit or two share a codeword once the word's neighbours are
decoded as well.  If two fingerprints differ in four bits or fewer, the errors
of the two best segments are (0, at most 2) or (1, 1); both cases have keys:

* one segment's bits as they are, with a codeword near another segment;
* codewords near two segments, where words of even parity give only their own
  codeword, since words one bit apart differ in parity.
"""

from __future__ import annotations

from itertools import combinations, permutations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridframe.llm.common import Forest, components, read, saved

SEED = 42
#: Bits of the three segments, from the lowest bit on.
SEGMENTS = (23, 23, 18)
#: Generator polynomial of the binary Golay code of length 23.
GENERATOR = 0b110001110101
MAX_BITS = 4


def shingle_hashes(text: bytes, words: int) -> np.ndarray:
    """XXH64 of each run of ``words`` words, A-Z in lower case, joined by a space."""
    parts = text.lower().split()
    if not parts:
        return np.empty(0, np.uint64)
    line = b" ".join(parts)
    if len(parts) <= words:
        return np.array([xxhash.xxh64_intdigest(line, SEED)], np.uint64)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
    starts = [0, *(ends[: len(parts) - words] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    return np.array([digest(line[i:j], SEED) for i, j in zip(starts, ends[words - 1 :].tolist())], np.uint64)


def majority(hashes: list[np.ndarray]) -> np.ndarray:
    """Per array of hashes, the 64-bit word of the bits set in over half of them.

    Eight byte-wide counters are summed in one 64-bit word, over at most 255
    hashes at a time so that none overflows.
    """
    counts = np.array([len(h) for h in hashes], np.int64)
    out = np.zeros(len(hashes), np.uint64)
    full = np.flatnonzero(counts)
    if not len(full):
        return out
    flat, sizes = np.concatenate(hashes), counts[full]
    blocks = -(-sizes // 255)
    first_block = np.cumsum(blocks) - blocks
    starts = np.repeat(np.cumsum(sizes) - sizes - 255 * first_block, blocks) + 255 * np.arange(blocks.sum())
    for bit in range(8):
        lanes = (flat >> np.uint64(bit)) & np.uint64(0x0101010101010101)
        sums = np.add.reduceat(lanes, starts).view(np.uint8).reshape(-1, 8).astype(np.int64)
        over = 2 * np.add.reduceat(sums, first_block, axis=0) > sizes[:, None]
        out[full] |= (over.astype(np.uint64) << (8 * np.arange(8, dtype=np.uint64) + np.uint64(bit))).sum(1, dtype=np.uint64)
    return out


def fingerprints(docs: DataFrame, id_col: str, text_col: str, words: int) -> DataFrame:
    """(id, fingerprint long) of every row; a null text counts as empty, fingerprint 0."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))

    def run(batches):
        for batch in batches:
            marks = majority([shingle_hashes(t.as_py() or b"", words) for t in batch.column(1)])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(marks.view(np.int64))], ["id", "fingerprint"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, fingerprint long")


class Golay:
    """Nearest codewords, named by their upper 12 bits."""

    def __init__(self):
        def remainder(word: int) -> int:
            for bit in range(22, 10, -1):
                if word >> bit & 1:
                    word ^= GENERATOR << (bit - 11)
            return word

        unit = [remainder(1 << i) for i in range(23)]
        self.low, self.high = np.zeros(1 << 12, np.uint16), np.zeros(1 << 11, np.uint16)
        for i in range(12):
            self.low[1 << i : 2 << i] = self.low[: 1 << i] ^ unit[i]
        for i in range(11):
            self.high[1 << i : 2 << i] = self.high[: 1 << i] ^ unit[12 + i]
        self.error = np.zeros(1 << 11, np.int64)  # the up to three wrong bits behind each remainder
        for n in (1, 2, 3):
            for bits in combinations(range(23), n):
                mark = 0
                for i in bits:
                    mark ^= unit[i]
                self.error[mark] = sum(1 << i for i in bits)

    def decode(self, word: np.ndarray) -> np.ndarray:
        return (word ^ self.error[self.low[word & 0xFFF] ^ self.high[word >> 12]]) >> 11

    def near(self, word: np.ndarray) -> np.ndarray:
        """Per word, 24 columns: its codeword and those of its one-bit neighbours,
        ascending, repeats as -1.  Words two bits apart or fewer share one."""
        around = word[:, None] ^ np.array([0, *(1 << i for i in range(23))])
        names = np.sort(self.decode(around), axis=1)
        names[:, 1:][names[:, 1:] == names[:, :-1]] = -1
        return names


def golay_keys(marks: np.ndarray, code: Golay) -> tuple[np.ndarray, np.ndarray]:
    """(key, index into ``marks``) so that marks four bits apart or fewer share a key."""
    word = marks.view(np.uint64)
    parts, at = [], 0
    for bits in SEGMENTS:
        parts.append(((word >> np.uint64(at)) & np.uint64((1 << bits) - 1)).astype(np.int64))
        at += bits
    near = [code.near(p) for p in parts]
    own = []
    for part, names in zip(parts, near):
        even = np.bitwise_count(part) % 2 == 0
        names = names.copy()
        names[even] = -1
        names[even, 0] = code.decode(part[even])
        own.append(names)
    keys, rows = [], []
    for table, (i, j) in enumerate(permutations(range(3), 2)):
        row, col = np.nonzero(near[j] >= 0)
        keys.append(table << 40 | parts[i][row] << 12 | near[j][row, col])
        rows.append(row)
    for table, (i, j) in enumerate(combinations(range(3), 2), 6):
        row, col = np.nonzero(own[i] >= 0)
        left, right = np.nonzero(own[j][row] >= 0)
        keys.append(table << 40 | own[i][row, col][left] << 12 | own[j][row[left], right])
        rows.append(row[left])
    return np.concatenate(keys), np.concatenate(rows)


def linked(keys: np.ndarray, marks: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """A forest over the marks that share a key and differ in ``max_bits`` or fewer;
    ``keys`` are sorted.  Compares each row with the next, the one after it and so
    on while keys stay equal, so memory stays in proportion to the rows."""
    nodes, place = np.unique(marks, return_inverse=True)
    forest, at, step = Forest(len(nodes)), np.arange(len(keys)), 0
    while len(at):
        step += 1
        at = at[at + step < len(keys)]
        at = at[keys[at] == keys[at + step]]
        close = at[np.bitwise_count((marks[at] ^ marks[at + step]).view(np.uint64)) <= max_bits]
        forest.join(place[close], place[close + step])
    child = np.flatnonzero(forest.root != np.arange(len(nodes)))
    return nodes[child], nodes[forest.root[child]]


def fingerprint_links(marks: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Edges (a, b) that connect the distinct fingerprints at most ``max_bits`` apart.

    Each task returns a forest of its links, never all pairs of a dense group.
    """
    if max_bits > MAX_BITS:
        raise ValueError(f"the keys cover at most {MAX_BITS} differing bits")

    def spread(batches):
        code = Golay()
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False)
            for k in range(0, len(values), 4096):
                part = values[k : k + 4096]
                keys, rows = golay_keys(part, code)
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(part[rows])], ["k", "fingerprint"])

    def match(batches):
        keys = marks = np.empty(0, np.int64)
        for batch in batches:
            keys = np.concatenate([keys, batch.column(0).to_numpy(zero_copy_only=False)])
            marks = np.concatenate([marks, batch.column(1).to_numpy(zero_copy_only=False).view(np.int64)])
            if len(keys) < 200_000:
                continue
            whole = np.searchsorted(keys, keys[-1])  # the last key may go on in the next batch
            a, b = linked(keys[:whole], marks[:whole], max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])
            keys, marks = keys[whole:], marks[whole:]
        a, b = linked(keys, marks, max_bits)
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return (marks.mapInArrow(spread, "k long, fingerprint long").repartition("k").sortWithinPartitions("k")
            .mapInArrow(match, "a long, b long"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """(id, fingerprint long, component) of every row of ``docs``.

    Texts link when their fingerprints differ in at most ``max_bits`` bits;
    ``component`` is the smallest id reachable by links.  Equal fingerprints are
    compared once.  Null and wordless texts have fingerprint 0 and link like any
    other; repeated rows stay repeated; a null id takes its group's smallest id,
    and null only if no row of the group has one.  Other columns are ignored.
    """
    rows = saved(fingerprints(docs, id_col, text_col, words), "fingerprints")
    classes = rows.groupBy("fingerprint").agg(F.min("id").alias("least"))
    groups = components(fingerprint_links(classes.select("fingerprint"), max_bits))
    linked_classes = classes.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    alone = linked_classes.where("component is null").select("fingerprint", F.col("least").alias("smallest"))
    joined = linked_classes.where("component is not null")
    smallest = joined.groupBy("component").agg(F.min("least").alias("smallest"))
    joined = joined.join(smallest, "component").select("fingerprint", "smallest")
    return rows.join(alone.unionByName(joined), "fingerprint").select(
        "id", "fingerprint", F.col("smallest").alias("component"))


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: 4-word shingles, up to 4 bits apart."""
    found = near_duplicates(read(spark, data_dir, "documents"), words=4, max_bits=4)
    return found.select(F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                        F.col("component").alias("component_id"))
