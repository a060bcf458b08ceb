"""Remove long byte strings that occur more than once, by suffix arrays over shards.

1. Every string of ``length`` bytes has an anchor, the smallest hash of the short
   strings in it, so equal strings have equal anchors.  Anchors seen once can't
   belong to a repeat; counting anchors leaves only the text around repeated ones.
2. That text is sharded by anchor, so that equal strings meet.  Each shard's suffix
   array comes from induced sorting; neighbours that share ``length`` bytes are repeats.
3. An anchor in very many places would overfill a shard.  Its strings are counted
   one by one, by 128-bit hash, which Spark combines before the shuffle.

Only places travel from there on; the documents are read again to cut them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridframe.llm.common import discard, read, saved
from gridframe.llm.suffixes import common_prefixes, suffix_array

ANCHOR = 40
#: Texts hashed together, and text of one suffix array, in bytes.
TOGETHER, SHARD = 1 << 20, 1 << 20
#: Places of an anchor beyond which its strings are counted one by one; below it they
#: take some 6 MB of text, whose suffix array fits a task.
CROWDED = 20_000
FACTOR = 0x9E3779B97F4A7C15


def powers(n: int, factor: int) -> np.ndarray:
    out = np.full(n, factor, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def anchors(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, first, last, hash): the strings that start at first to last have one anchor."""
    sizes = np.array([len(t) for t in texts])
    codes = np.frombuffer(b"".join(texts), np.uint8)
    if len(codes) < length:
        return (np.empty(0, np.int64),) * 3 + (np.empty(0, np.int64),)
    n = len(codes) - ANCHOR + 1
    total = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * powers(len(codes), FACTOR), out=total[1:])
    mark = (total[ANCHOR:] - total[:n]) * powers(n, pow(FACTOR, -1, 1 << 64))
    mark = (mark ^ mark >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    mark ^= mark >> np.uint64(32)
    # The smallest of each run of anchors; ties go to the first, wherever the run stands.
    places = int(n).bit_length()
    least = mark >> np.uint64(places) << np.uint64(places) | np.arange(n, dtype=np.uint64)
    run, width = length - ANCHOR + 1, 1
    while width * 2 <= run:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[: n - run + 1], least[run - width :])
    at = (least & np.uint64((1 << places) - 1)).astype(np.int64)
    start = np.cumsum(sizes) - sizes
    inside = np.zeros(len(codes) + 1, np.int32)
    fits = sizes >= length
    np.add.at(inside, start[fits], 1)
    np.add.at(inside, (start + sizes - length + 1)[fits], -1)
    valid = np.flatnonzero(np.cumsum(inside[: len(at)]))
    new = np.flatnonzero(np.concatenate([[True], (np.diff(at[valid]) != 0) | (np.diff(valid) > 1)])[: len(valid)])
    first, last = valid[new], valid[np.concatenate([new[1:], [len(valid)]]) - 1]
    text = np.searchsorted(start + sizes, first, side="right")
    return text, first - start[text], last - start[text], mark[at[first]].view(np.int64)


def slices(batch: pa.RecordBatch):
    """(first row, texts) of slices of about ``TOGETHER`` bytes; null is empty."""
    texts, start, size = [], 0, 0
    for i, text in enumerate(batch.column("text")):
        texts.append(text.as_py() or b"")
        size += len(texts[-1])
        if size > TOGETHER or i == len(batch) - 1:
            yield start, texts
            texts, start, size = [], i + 1, 0


def repeated(parts: list[bytes], copies: np.ndarray, length: int) -> np.ndarray:
    """For each byte of the joined ``parts``: does a string of ``length`` bytes start here
    that starts elsewhere too?  A part stands for ``copies`` equal ones."""
    sizes = np.array([len(p) for p in parts])
    text = np.frombuffer(b"\0".join([*parts, b""]), np.uint8)
    weight, ends = np.repeat(copies, sizes + 1), np.repeat(np.cumsum(sizes + 1) - 1, sizes + 1)
    array = suffix_array(text, length)
    whole = -(-length // 8) * 8
    shared = common_prefixes(text, array, whole)[array]
    if whole > length:  # the last bytes, fewer than eight, one by one
        for i in np.flatnonzero(shared == whole - 8):
            a, b = array[i - 1] + whole - 8, array[i] + whole - 8
            if text[a : a + length % 8].tobytes() == text[b : b + length % 8].tobytes() and max(a, b) + length % 8 <= len(text):
                shared[i] = whole
    group = np.cumsum(shared < whole) - 1
    counted = np.where(array + length <= ends[array], weight[array], 0)
    found = np.zeros(len(text), bool)
    found[array] = (np.bincount(group, counted)[group] > 1) & (counted > 0)
    return found


def starts(segments: DataFrame, length: int, row: str) -> DataFrame:
    """(row, mark, first, last) of the repeated strings in segments that are sorted by anchor."""
    def search(rows: list[tuple]) -> pa.RecordBatch:
        distinct: dict[bytes, int] = {}
        part = np.array([distinct.setdefault(r[4], len(distinct)) for r in rows], np.int64)
        parts = list(distinct)
        found = repeated(parts, np.bincount(part, minlength=len(parts)), length) if parts else np.zeros(0, bool)
        edges = np.flatnonzero(np.diff(np.concatenate([[0], found.astype(np.int8), [0]])))
        begin, end = edges[::2], edges[1::2]
        base = np.cumsum([0, *(len(p) + 1 for p in parts)])
        low, high = np.searchsorted(begin, base[part]), np.searchsorted(begin, base[part + 1])
        out = [(r[1], r[2], r[3] + int(begin[k] - base[p]), r[3] + int(end[k] - 1 - base[p]))
               for r, p, i, j in zip(rows, part, low, high) for k in range(i, j)]
        columns = list(zip(*out)) or [()] * 4
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int32(), pa.int32()))], ["row", "mark", "first", "last"])

    def run(batches):
        rows, size = [], 0
        for batch in batches:
            for r in zip(*(c.to_pylist() for c in batch.columns)):
                if size > SHARD and r[0] != rows[-1][0]:
                    yield search(rows)
                    rows, size = [], 0
                rows.append(r)
                size += len(r[4])
        if rows:
            yield search(rows)

    return segments.mapInArrow(run, row)


def repeat_places(texts: DataFrame, length: int) -> DataFrame:
    """A table (row, mark, first, last) of the ranges of places where repeated strings start."""
    def find(batches):
        for batch in batches:
            for start, part in slices(batch):
                text, first, last, mark = anchors(part, length)
                take = pa.array(text + start)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(mark), batch.column("row").take(take), batch.column("mark").take(take),
                     pa.array(first.astype(np.int32)), pa.array(last.astype(np.int32))], ["anchor", "row", "mark", "first", "last"])

    def cut(batches):
        """The text of each range, or for a crowded anchor the hash of each string."""
        for batch in batches:
            out = []
            for row, mark, text, found in zip(*(c.to_pylist() for c in batch.columns)):
                for f in found:
                    if f["crowded"]:
                        out += [(None, row, mark, i, xxhash.xxh3_128_digest(text[i : i + length])) for i in range(f["first"], f["last"] + 1)]
                    else:
                        out.append((f["anchor"], row, mark, f["first"], text[f["first"] : f["last"] + length]))
            columns = list(zip(*out)) or [()] * 5
            kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], ["anchor", "row", "mark", "first", "part"])

    place = "row long, mark int, first int, last int"
    found = saved(texts.mapInArrow(find, f"anchor long, {place}"), "anchors")
    often = found.groupBy("anchor").agg(F.count("*").alias("places")).where("places > 1")
    near = found.join(often, "anchor").groupBy("row", "mark").agg(F.collect_list(
        F.struct("anchor", "first", "last", (F.col("places") > CROWDED).alias("crowded"))).alias("found"))
    cuts = texts.join(near, ["row", "mark"]).select("row", "mark", "text", "found").mapInArrow(
        cut, "anchor long, row long, mark int, first int, part binary")
    cuts = saved(cuts, "cuts")
    discard(found)
    sorted_cuts = cuts.where("anchor is not null").repartition("anchor").sortWithinPartitions("anchor")
    single = cuts.where("anchor is null")
    twice = single.groupBy("part").agg(F.count("*").alias("n")).where("n > 1")
    places = saved(starts(sorted_cuts, length, place).unionByName(
        single.join(twice, "part").select("row", "mark", "first", F.col("first").alias("last"))), "places")
    discard(cuts)
    return places


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 200,
                    characters: bool = False) -> DataFrame:
    """``docs`` with the columns ``kept`` (binary), ``n_bytes``, ``n_removed`` and ``n_spans``.

    Every byte is removed that a string of ``length`` bytes covers which also starts
    anywhere else in the table, judged on the input.  Strings lie within one text; a null
    text is empty.  Rows that repeat id and text count as separate texts.  With
    ``characters``, ``kept`` is a string without the characters that were cut in two.
    """
    if length < 2 * ANCHOR:
        raise ValueError(f"length must be at least {2 * ANCHOR}")
    row, mark = F.xxhash64(F.col(id_col)), F.shiftright(F.xxhash64(F.col(text_col)), 32).cast("int")
    text = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    places = repeat_places(docs.select(row.alias("row"), mark.alias("mark"), text.alias("text")), length)
    spans = places.groupBy("row", "mark").agg(F.collect_list(F.struct("first", "last")).alias("spans"))

    def cut(batches):
        for batch in batches:
            kept, removed, runs = [], [], []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
                parts, end, count = [], 0, 0
                for s in sorted((s["first"], s["last"] + length) for s in spans or []):
                    if s[0] > end or not count:
                        parts.append(text[end : s[0]])
                        count += 1
                    end = max(end, s[1])
                parts.append(text[end:])
                kept.append(b"".join(parts)), runs.append(count), removed.append(len(text) - len(kept[-1]))
            sizes = [len(k) + r for k, r in zip(kept, removed)]
            rest = [batch.column("docs").field(i) for i in range(batch.column("docs").type.num_fields)]
            kept = pa.array([k.decode("utf-8", "ignore") for k in kept]) if characters else pa.array(kept, pa.binary())
            added = [kept, *(pa.array(x, pa.int64()) for x in (sizes, removed, runs))]
            yield pa.RecordBatch.from_arrays([*rest, *added], [*batch.column("docs").type.names, "kept", "n_bytes", "n_removed", "n_spans"])

    others = [c for c in docs.columns if c not in (text_col, "kept", "n_bytes", "n_removed", "n_spans")]
    whole = docs.select(F.struct(*others).alias("docs"), row.alias("row"), mark.alias("mark"), text.alias("text"))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(others).schema)
    return whole.join(spans, ["row", "mark"], "left").select("docs", "text", "spans").mapInArrow(
        cut, f"{fields}, kept {'string' if characters else 'binary'}, n_bytes long, n_removed long, n_spans long")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without its repeated strings of 200 bytes."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return without_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
