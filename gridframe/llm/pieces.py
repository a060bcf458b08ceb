"""SentencePiece encoding and decoding with a relational lattice.

Texts are cut wherever no piece holds both neighbouring characters, so that a cut
never changes the result.  The corpus's distinct fragments are encoded as tables:
their substrings, up to the longest piece, join the piece table, and the matches of a
fragment form its lattice.  A fold over the lattice in order of score takes each piece
that joins two others, which is how these models are meant to be read: the ids are
those of the sentencepiece library.  Documents then look their fragments up.  The most
frequent ones travel to every task, a number with a set bound; the others are joined
by document.  The rare chains too long for a lattice are joined by the same rule where
they stand.
"""

from __future__ import annotations

import heapq
import os
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridframe.llm.common import discard, read, saved, setting

SPACE = "▁"
#: Stands for a U+2581 that the text itself holds, which is written as bytes.
OWN_SPACE = "\uffff"
#: Characters of a fragment in the lattice, at most; its places are the bits of a long.
LONGEST = 48
#: Fragments that every task holds, at most.
FREQUENT = 1_000_000
#: Fragments of one task; the matches of more wouldn't fit its memory and spill.
TASK_WORDS = 30_000
#: Bytes of text whose fragments are looked up at once, and of text cut at once; a longer text stands alone.
LOOKED_UP, CUT = 1 << 23, 1 << 20
#: Fragments that are replaced by their ids at once.
FILLED = 1 << 20
#: Stands in the lattice for the id of a character without a piece.
NO_PIECE = (1 << 28) - 1


def slices(batch: pa.RecordBatch, sizes: np.ndarray, most: int):
    """``batch`` in parts whose rows' ``sizes`` add up to about ``most``."""
    part = np.cumsum(sizes, dtype=np.int64) // most
    starts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(batch)]
    return (batch.slice(a, b - a) for a, b in zip(starts, starts[1:]) if b > a)


def text_slices(batch: pa.RecordBatch, most: int):
    return slices(batch, pc.binary_length(batch.column("text")).to_numpy(), most)


class Pieces:
    """The pieces of a model file with their ids and scores."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        every = range(model.get_piece_size())
        self.table = [(model.id_to_piece(i), i, model.get_score(i)) for i in every
                      if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        text = {i: p.replace(SPACE, " ").encode() for p, i, _ in self.table} | {i: bytes([b]) for b, i in enumerate(self.bytes)}
        self.text = pa.array([text.get(i, b"") for i in every], pa.binary())
        self.id = {p: i for p, i, _ in self.table}
        self.rank = {p: rank for rank, (p, _, _) in enumerate(sorted(self.table, key=lambda row: -row[2]))}
        #: Ids are kept in as few bytes as the model allows.
        self.code = np.dtype(">u2" if model.get_piece_size() <= 2**16 else ">u4")
        self.longest = max(len(p) for p, _, _ in self.table)
        pairs = {p[i : i + 2] for p, _, _ in self.table for i in range(len(p) - 1)}
        linked = sorted(set("".join(pairs)))
        self.kind = np.zeros(ord(linked[-1]) + 2, np.uint16)
        self.kind[[ord(c) for c in linked]] = np.arange(1, len(linked) + 1)
        self.apart = np.ones((len(linked) + 1,) * 2, bool)
        for a, b in pairs:
            self.apart[self.kind[ord(a)], self.kind[ord(b)]] = False

    def fragments(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Parts that no piece crosses, of all texts in turn, and their number in each text.

        Joined they give the texts with their spaces marked.
        """
        marked = [SPACE + t.replace(SPACE, OWN_SPACE).replace(" ", SPACE) if t else "" for t in texts.to_pylist()]
        ends = np.cumsum([len(t) for t in marked], dtype=np.int64)
        whole = "".join(marked)
        codes = np.frombuffer(whole.encode("utf-32-le"), np.uint32)
        kinds = self.kind[np.minimum(codes, len(self.kind) - 1)]
        cut = np.ones(len(codes) + 1, bool)
        cut[1:-1] = self.apart[kinds[:-1], kinds[1:]]
        cut[ends] = True
        cuts = np.flatnonzero(cut)
        width = np.ones(len(codes) + 1, np.uint8)
        width[0] = 0
        for longer in (0x80, 0x800, 0x10000):
            width[1:] += codes >= longer
        places = np.cumsum(width, dtype=np.int32)[cuts]
        found = pa.StringArray.from_buffers(len(cuts) - 1, pa.py_buffer(places), pa.py_buffer(whole.encode()))
        return found, np.diff(np.searchsorted(cuts, ends), prepend=0)

    def fold(self, chain: str) -> bytes:
        """Codes of a chain too long for a row's lattice: neighbours join by rank, the leftmost first.

        Takes about 100 bytes of memory for each character.
        """
        last = len(chain)
        end, begin = array("q", range(1, last + 2)), array("q", range(-1, last))
        waiting: list[int] = []

        def offer(start: int) -> None:
            """Puts the piece that starts here and its right neighbour in line, if they make a piece."""
            if start >= 0 and end[start] < last and (rank := self.rank.get(chain[start : end[end[start]]])) is not None:
                heapq.heappush(waiting, rank << 40 | start)

        for start in range(last):
            offer(start)
        while waiting:
            rank, start = divmod(heapq.heappop(waiting), 1 << 40)
            middle = end[start]
            # The two may have joined others since.
            if middle and middle < last and self.rank.get(chain[start : end[middle]]) == rank:
                end[start], end[middle] = end[middle], 0
                begin[end[start]] = start
                offer(start)
                offer(begin[start])
        ids, start = [], 0
        while start < last:
            piece = chain[start : end[start]]
            known = self.id.get(piece)
            ids += [known] if known is not None else [self.bytes[b] for b in piece.replace(OWN_SPACE, SPACE).encode()]
            start = end[start]
        return np.array(ids, self.code).tobytes()

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """The UTF-8 texts whose ids end at ``ends``."""
        found = self.text.take(pa.array(ids))
        places, data = np.frombuffer(found.buffers()[1], np.int32), memoryview(found.buffers()[2] or b"")
        ends = places[ends].tolist()
        return [bytes(data[a + 1 : b]) for a, b in zip([0, *ends], ends)]


def lattice(vocabulary: DataFrame, pieces: Pieces) -> DataFrame:
    """``vocabulary`` (word, n) with ``ids``, the pieces of each word.

    A character without a piece is written as its bytes.  The piece table is
    broadcast: the model's size bounds it.  Rows stay partitioned by word.
    """
    spark = vocabulary.sparkSession
    # An edge is one long: the piece's rank (23 bits), its start and size (6 bits each) and its id.
    order = {score: rank for rank, score in enumerate(sorted({s for _, _, s in pieces.table}, reverse=True))}
    known = [(p, order[s] << 40 | len(p) << 28 | i) for p, i, s in pieces.table if len(p) <= LONGEST]
    table = F.broadcast(spark.createDataFrame(known, "piece string, edge long"))
    length = F.char_length("word")
    start = F.explode(F.sequence(F.lit(0), length - 1)).alias("start")
    size = F.explode(F.sequence(F.lit(1), F.least(F.lit(pieces.longest), length - F.col("start")))).alias("size")
    parts = vocabulary.select("word", "n", start).select("word", "n", "start", size)
    parts = parts.withColumn("piece", F.substring("word", F.col("start") + 1, F.col("size")))
    edges = parts.join(table, "piece", "left").where("edge is not null or size = 1")
    edge = F.coalesce("edge", F.lit(((1 << 23) - 1) << 40 | 1 << 28 | NO_PIECE)) + F.shiftleft(F.col("start").cast("long"), 34)
    joined = edges.groupBy("word", "n").agg(F.sort_array(F.collect_list(edge)).alias("edges"))

    # Bit i of a long stands for the place before character i.
    start, size = "cast(e >> 34 & 63 as int)", "cast(e >> 28 & 63 as int)"

    def spans(parts: int) -> str:
        """Does the edge run from cut to cut over so many parts?"""
        return (f"(cuts >> {start} & 1) = 1 and (cuts >> {start} + {size} & 1) = 1 "
                f"and bit_count(cuts >> {start} & (2L << {size}) - 1) = {parts + 1}")

    cuts = F.expr(f"aggregate(edges, (2L << char_length(word)) - 1, (cuts, e) -> "
                  f"if({spans(2)}, cuts & ~((1L << {size}) - 2 << {start}), cuts))")
    path = F.expr(f"sort_array(transform(filter(edges, e -> {spans(1)}), e -> (e >> 34 & 63) << 28 | e & {NO_PIECE}))")
    found = joined.select("word", "n", "edges", cuts.alias("cuts")).select("word", "n", path.alias("path"))
    ids = F.array(*map(F.lit, pieces.bytes))

    def spelled(place):
        char = F.substring("word", F.shiftright(place, 28).cast("int") + 1, F.lit(1))
        raw = F.encode(F.when(char == OWN_SPACE, SPACE).otherwise(char), "utf-8")
        return F.transform(F.sequence(F.lit(1), F.octet_length(raw)),
                           lambda i: F.get(ids, F.conv(F.hex(F.substring(raw, i, F.lit(1))), 16, 10).cast("int")))

    piece = lambda place: place.bitwiseAND(F.lit(NO_PIECE)).cast("int")
    plain = F.transform("path", piece)
    mixed = F.flatten(F.transform("path", lambda p: F.when(piece(p) == NO_PIECE, spelled(p)).otherwise(F.array(piece(p)))))
    return found.select("word", "n", F.when(F.exists("path", lambda p: piece(p) == NO_PIECE), mixed).otherwise(plain).alias("ids"))


def encode(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text", frequent: int = FREQUENT) -> DataFrame:
    """(id, ids, exact) of every row; ``exact`` says that decoding gives the text again, by its hash.

    Null and empty texts have no ids.  Repeated rows stay; other columns are
    ignored.  Only the noncharacter U+FFFF doesn't survive the round trip.
    """
    pieces = Pieces(model)
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(id_col).alias("row"), F.xxhash64(text).alias("mark"), text.alias("text"))

    def fragmented(batches):
        """Parts of the batches with the fragments of all their texts, and the fragments' number in each text."""
        for batch in batches:
            for part in text_slices(batch, LOOKED_UP):
                found, sizes = zip(*(pieces.fragments(some.column("text")) for some in text_slices(part, CUT)))
                yield part, pa.chunked_array(found), np.concatenate(sizes)

    def count(batches):
        for _, found, _ in fragmented(batches):
            seen = pa.RecordBatch.from_struct_array(pc.value_counts(found)).rename_columns(["word", "n"])
            yield seen.filter(pc.less_equal(pc.utf8_length(seen.column("word")), LONGEST))

    vocabulary = texts.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counted = saved(vocabulary, "vocabulary")
    vocabulary = counted.repartition(1 + counted.count() // TASK_WORDS, "word")
    codes = F.unhex(F.array_join(F.transform("ids", lambda i: F.lpad(F.hex(i), 2 * pieces.code.itemsize, "0")), ""))
    # A task's words are few enough to gather their edges without sorting them first.
    with setting(docs.sparkSession, "spark.sql.objectHashAggregate.sortBased.fallbackThreshold", 4 * TASK_WORDS):
        known = saved(lattice(vocabulary, pieces).select("word", "n", codes.alias("codes")), "words")
    discard(counted)
    taken, rarest = 0, 0
    for row in known.groupBy("n").count().orderBy(F.desc("n")).limit(frequent + 1).toLocalIterator():
        taken += row["count"]
        if taken > frequent:
            rarest = row["n"]
            break
    common = known.where(F.col("n") > rarest).toArrow().sort_by([("n", "descending")])
    n_common = len(common)
    shared = docs.sparkSession.sparkContext.broadcast(
        (common["word"].cast(pa.string()).combine_chunks(), common["codes"].cast(pa.binary()).combine_chunks()))

    def look_up(batches):
        """Parts of the batches with their fragments as numbers, the fragments' number in each text, and each text's rare ones.

        Common fragments have their places in the shared list; a text's rare ones are numbered after those.
        """
        for part, found, sizes in fragmented(batches):
            at = pc.index_in(found, value_set=shared.value[0])
            words = found.filter(at.is_null()).to_pylist()
            at = at.fill_null(-1).to_numpy().astype(np.int32)
            gaps = np.flatnonzero(at < 0)
            rare: list[dict[str, int]] = [{} for _ in range(len(part))]
            texts = np.searchsorted(np.cumsum(sizes), gaps, side="right").tolist()
            at[gaps] = [n_common + rare[t].setdefault(w, len(rare[t])) for t, w in zip(texts, words)]
            yield part, at, sizes, rare

    def outline(batches):
        kind = pa.list_(pa.struct([("number", pa.int32()), ("codes", pa.binary())]))
        for part, at, sizes, rare in look_up(batches):
            # Bytes of equal weight stand together, which packs them best.
            packed = [pa.compress(a.view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True) for a in np.split(at, np.cumsum(sizes)[:-1])]
            chains = [[{"number": k, "codes": pieces.fold(w)} for w, k in words.items() if len(w) > LONGEST] for words in rare]
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in ("id", "row", "mark")), pa.array(sizes, pa.int32()), pa.array(packed, pa.binary()),
                                              pa.array(chains, kind)], ["id", "row", "mark", "size", "numbers", "chains"])

    def rare(batches):
        for part, _, _, rare in look_up(batches):
            found = [(t, k, w) for t, words in enumerate(rare) for w, k in words.items() if len(w) <= LONGEST]
            text, number, word = zip(*found) if found else ((), (), ())
            text = pa.array(text, pa.int32())
            yield pa.RecordBatch.from_arrays([part.column("row").take(text), part.column("mark").take(text), pa.array(number, pa.int32()),
                                              pa.array(word, pa.string())], ["row", "mark", "number", "word"])

    # Rare fragments come to their documents as ids, and documents as numbers of fragments: texts are never shuffled.
    others = texts.select("row", "mark", "text").mapInArrow(rare, "row long, mark long, number int, word string").join(
        known.where(F.col("n") <= rarest).select("word", "codes"), "word").select("row", "mark", "number", "codes").repartition("row", "mark")
    others = others.groupBy("row", "mark").agg(F.collect_set(F.struct("number", "codes")).alias("rare"))

    def fill(batches):
        for batch in batches:
            for part in slices(batch, batch.column("size").to_numpy(), FILLED):
                sizes = part.column("size").to_numpy()
                packed = zip(part.column("numbers").to_pylist(), sizes.tolist())
                planes = [np.frombuffer(pa.decompress(p, 4 * n, "zstd", asbytes=True), np.uint8).reshape(4, n) for p, n in packed]
                at = np.ascontiguousarray(np.concatenate(planes, axis=1).T).view(np.int32).ravel()
                # The rare fragments of all these texts follow the common ones.
                lists = [part.column(c) for c in ("rare", "chains")]
                lengths = [c.value_lengths().fill_null(0).to_numpy() for c in lists]
                first = np.cumsum(sum(lengths)) - sum(lengths)
                places = np.concatenate([np.repeat(first, n) + c.flatten().field("number").to_numpy() for c, n in zip(lists, lengths)])
                more = pa.concat_arrays([c.flatten().field("codes") for c in lists]).take(pa.array(np.argsort(places)))
                at = at + np.where(at < n_common, 0, np.repeat(first, sizes))
                found = pa.concat_arrays([shared.value[1], more]).take(pa.array(at))
                ends = np.frombuffer(found.buffers()[1], np.int32)[np.cumsum(sizes)] // pieces.code.itemsize
                ids = np.frombuffer(found.buffers()[2] or b"", pieces.code, count=ends[-1]).astype(np.int32)
                exact = [xxhash.xxh64_intdigest(t, 42) == mark % 2**64 for t, mark in zip(pieces.decode(ids, ends), part.column("mark").to_pylist())]
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(ids))
                yield pa.RecordBatch.from_arrays([part.column("id"), lists, pa.array(exact, pa.bool_())], ["id", "ids", "exact"])

    kind = texts.schema["id"].dataType.simpleString()
    outlines = texts.mapInArrow(
        outline, f"id {kind}, row long, mark long, size int, numbers binary, chains array<struct<number: int, codes: binary>>")
    return outlines.join(others, ["row", "mark"], "left").select("id", "mark", "size", "numbers", "chains", "rare").mapInArrow(
        fill, f"id {kind}, ids array<int>, exact boolean")


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The piece ids of every document, and whether they decode to its text."""
    return encode_with_default(read(spark, data_dir, "documents"), tokenizer_dir)


def encode_with_default(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode(docs, model).select(F.col("id").alias("doc_id"), F.size("ids").alias("n_pieces"), "ids", "exact")
