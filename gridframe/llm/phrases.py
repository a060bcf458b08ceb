"""Word pairs and longer phrases that stand together more often than chance, by language.

Texts become number sequences in shards of bounded size.  Each shard has an index in the
manner of a Burrows-Wheeler transform: its places are sorted by the words that follow, so
every phrase is an interval of places, and the words before an interval's places give
all phrases that are longer by one word.  Their counts are summed over the shards.

A frequent phrase holds only frequent words and pairs.  So words are counted
first and pairs next, and sequences are cut at whatever is too rare.  Each word is
counted with a list of its shards, through which its number gets back to them.  Pairs travel to every task as a filter of set size, which may
let rare pairs through, at the cost of some work, but never stops a frequent one.
"""

from __future__ import annotations

import string
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridframe.llm.common import batches_of, discard, read, saved
from gridframe.operators.reshape import file_positions

#: No phrase crosses one of these characters.
BREAKS = b".,;:!?\n\x0b\x0c\r"
FOLD = bytes.maketrans(string.ascii_uppercase.encode() + b"\t" + BREAKS, string.ascii_lowercase.encode() + b" " + b"\n" * len(BREAKS))
#: Words that a task holds in unfinished shards, at most; counting a shard's phrases takes about 90 bytes a word.
SHARD_WORDS = 2_000_000
#: Bytes of text cut into words at once, at least.
TOGETHER = 1 << 20
#: Words of all sequences for each share of the longer phrases, whose counts one task adds up.
SHARE_WORDS = 1_000_000
#: Bits of the pair filter, at most: 128 MB.
FILTER_BITS = 1 << 30
#: Stands in sequences for a break and for words and links that are too rare.
CUT = -1


class Numbers(dict):
    """Numbers words as they come."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def blocks(text: bytes):
    """Parts of a folded text that end at breaks."""
    start = 0
    while start < len(text):
        end = text.find(b"\n", start + TOGETHER) + 1 or len(text)
        yield text[start:end]
        start = end


def number_words(batches):
    """Shards (shard, lang, sequence, words, counts) of the texts of one task; null texts are empty."""
    task, number, shards = TaskContext.get().partitionId(), 0, {}

    def finish(lang: str) -> pa.RecordBatch:
        nonlocal number
        numbers, parts = shards.pop(lang)
        sequence = np.concatenate(parts)
        counts = np.bincount(sequence, minlength=len(numbers))
        number += 1
        return pa.RecordBatch.from_pydict({
            "shard": pa.array([task << 32 | number]), "lang": pa.array([lang], pa.string()), "sequence": [sequence.tobytes()],
            "words": pa.array([list(numbers)[2:]], pa.list_(pa.binary())), "counts": pa.array([counts[2:]], pa.list_(pa.int64()))})

    sizes: dict[str, int] = {}
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            for block in blocks((text.as_py() or b"").translate(FOLD)):
                numbers, parts = shards.setdefault(lang, (Numbers({b"\n": 0, b"": 1}), []))
                words = (block.replace(b"\n", b" \n ") + b" \n").split(b" ")
                sequence = np.array(list(map(numbers.__getitem__, words)), np.int32)
                parts.append(sequence[sequence != 1])
                sizes[lang] = sizes.get(lang, 0) + len(parts[-1])
                if sum(sizes.values()) > SHARD_WORDS:  # the largest shard is done; the others go on growing
                    done = max(sizes, key=sizes.get)
                    del sizes[done]
                    yield finish(done)
    for lang in list(shards):
        yield finish(lang)


def changes(values: np.ndarray) -> np.ndarray:
    """Where a value differs from the one before it; the first one does."""
    new = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=new[1:])
    return new


def count_phrases(sequence: np.ndarray, longest: int):
    """(phrases, counts) for one word, two words and so on up to ``longest``.

    ``phrases`` has a row of words for each phrase.  None holds ``CUT``.  Places and words
    are kept in four bytes each, since several lists as long as the sequence are held at once.
    """
    text = np.append(sequence, np.int32(CUT)) - np.int32(CUT)
    seen = np.zeros(text.max() + 1, bool)
    seen[text] = True
    words = np.flatnonzero(seen).astype(np.int32) + np.int32(CUT)
    text = (np.cumsum(seen, dtype=np.int32) - np.int32(1))[text]
    rank, reach, order = text, 1, None
    while reach < longest:  # ranks by the words that follow, twice as many each time
        key = rank.astype(np.int64)
        key *= len(text)
        key += np.roll(rank, -reach)
        order = np.argsort(key, kind="stable").astype(np.int32)
        reach *= 2
        if reach < longest:
            rank = np.empty_like(text)
            rank[order] = np.cumsum(changes(key[order]), dtype=np.int32) - np.int32(1)
        del key
    if order is None:
        order = np.argsort(text, kind="stable").astype(np.int32)
    del rank
    first, last = text[order], text[order - 1]
    del order, text
    # Sorting the places by the word before them leads to that word's places, in the same order.
    before = np.argsort(last, kind="stable").astype(np.int32)
    del last
    interval, phrases = first, np.arange(len(words), dtype=np.int32)[:, None]
    start = np.flatnonzero(changes(first))
    for size in range(1, longest + 1):
        if size > 1:
            inner = interval[before]
            new = changes(first) | changes(inner)
            start, interval = np.flatnonzero(new), np.cumsum(new, dtype=np.int32) - np.int32(1)
            phrases = np.column_stack([first[start], phrases[inner[start]]])
            del inner, new
        whole = (phrases > 0).all(axis=1)
        yield words[phrases[whole]], np.diff(start, append=len(first))[whole]


def phrase_shares(sequence: np.ndarray, longest: int, shares: int):
    """Phrases of three words, four words and so on, dealt by their words: rows (share, size, phrases, counts)."""
    for phrases, n in islice(count_phrases(sequence, longest), 2, None):
        mixed = np.zeros(len(phrases), np.uint64)
        for word in phrases.T:
            mixed = (mixed ^ word.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(32)
        share = (mixed % np.uint64(shares)).astype(np.int32)
        order = np.argsort(share, kind="stable")
        start = np.flatnonzero(changes(share[order])).tolist()
        phrases, n, ends = phrases[order], n[order].astype(np.int64), [*start[1:], len(order)]
        for i in range(0, len(start), 1 << 12):
            parts = list(zip(start, ends))[i : i + (1 << 12)]
            yield pa.RecordBatch.from_arrays([
                pa.array(share[order[start[i : i + (1 << 12)]]]), pa.array([phrases.shape[1]] * len(parts), pa.int32()),
                *(pa.array([column[a:b].tobytes() for a, b in parts], pa.binary()) for column in (phrases, n))], ["share", "size", "phrases", "counts"])


def add_counts(rows: pa.Table, least: int) -> pa.Table:
    """(phrase, n) of the phrases of one share and size that occur ``least`` times."""
    size = rows["size"][0].as_py()
    phrases = np.frombuffer(b"".join(rows["phrases"].to_pylist()), np.int32).reshape(-1, size)
    counts = np.frombuffer(b"".join(rows["counts"].to_pylist()), np.int64)
    order = np.lexsort(phrases.T)
    phrases = phrases[order]
    new = np.ones(len(order), bool)
    np.any(phrases[1:] != phrases[:-1], axis=1, out=new[1:])
    start = np.flatnonzero(new)
    n = np.add.reduceat(counts[order], start)
    found = phrases[start[n >= least]]
    offsets = np.arange(len(found) + 1, dtype=np.int32) * np.int32(size)
    return pa.table({"phrase": pa.ListArray.from_arrays(pa.array(offsets), pa.array(found.ravel())), "n": n[n >= least]})


def place(pairs: np.ndarray, bits: int) -> np.ndarray:
    """The bit of each pair in a filter of ``bits`` bits, a power of two."""
    mixed = pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(65 - bits.bit_length())).astype(np.int64)


def pair_filter(pairs: DataFrame) -> np.ndarray:
    """Bits that are set where a pair belongs, sixteen for each pair up to ``FILTER_BITS``."""
    bits = min(FILTER_BITS, max(1 << 15, 1 << (16 * pairs.count()).bit_length()))

    def places(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(place(batch.column("pair").to_numpy(), bits) + 1)], ["bit"])

    # Spark's bitmaps hold 2**15 bits each, counted from one.
    parts = pairs.select("pair").mapInArrow(places, "bit long").groupBy(F.bitmap_bucket_number("bit").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bitmap"))
    out = np.zeros((bits >> 15, 1 << 12), np.uint8)
    for row in parts.toLocalIterator():
        out[row.part - 1] = np.frombuffer(row.bitmap, np.uint8)
    return out.ravel()


def deal_numbers(batches):
    """For each shard in a batch of words (id, at) a row (of, places, ids): the words' places there and their numbers."""
    for batch in batches:
        at = batch.column("at")
        shard, place = (at.flatten().field(name).to_numpy() for name in ("shard", "place"))
        order = np.argsort(shard, kind="stable")
        start = np.flatnonzero(changes(shard[order]))
        columns = place, np.repeat(batch.column("id").to_numpy(), at.value_lengths().to_numpy())
        packed = [pa.array([part.tobytes() for part in np.split(c[order], start[1:])][: len(start)], pa.binary()) for c in columns]
        yield pa.RecordBatch.from_arrays([pa.array(shard[order][start]), *packed], ["of", "places", "ids"])


def keep_frequent_words(shard: pa.Table, words: pa.Table) -> pa.Table:
    """The shard's sequence in the numbers that frequent words have in all shards."""
    places, numbers = (np.frombuffer(b"".join(words[name].to_pylist()), np.int32) for name in ("places", "ids"))
    ids = np.full(1 + places.max(initial=0), CUT, np.int32)
    ids[places] = numbers
    sequence = np.frombuffer(shard["sequence"][0].as_py(), np.int32) - 2
    sequence = np.where((sequence >= 0) & (sequence < len(ids)), ids[np.clip(sequence, 0, len(ids) - 1)], np.int32(CUT))
    sequence = sequence[(sequence != CUT) | (np.roll(sequence, 1) != CUT)]
    return pa.table({"shard": shard["shard"], "sequence": [sequence.tobytes()]})


def joined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Pairs of words as one number each."""
    return first.astype(np.int64) << 32 | second


def cut_rare_pairs(sequence: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """``sequence`` with a cut between neighbours that the filter doesn't know; lone words go."""
    linked = (sequence[:-1] != CUT) & (sequence[1:] != CUT)
    at = place(joined(sequence[:-1], sequence[1:])[linked], 8 * len(frequent))
    linked[linked] = frequent[at >> 3] >> (at & 7).astype(np.uint8) & 1
    kept = np.append(linked, False) | np.insert(linked, 0, False)
    ends = kept & ~np.append(linked, False)
    return np.insert(sequence[kept], np.flatnonzero(ends[kept]) + 1, CUT)


def frequent_phrases(docs: DataFrame, lang_col: str, text_col: str, least: int, longest: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Languages (lang, words), words (id, lang, word) and phrases (phrase, n) that occur ``least`` times.

    ``phrase`` lists word ids, which differ between languages; single words are among the phrases.
    """
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).cast("string").cast("binary").alias("text"))
    shards = saved(texts.mapInArrow(number_words, "shard long, lang string, sequence binary, words array<binary>, counts array<long>"), "numbered-texts")
    langs = shards.groupBy("lang").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b)).alias("words"))
    places = shards.select("shard", "lang", F.posexplode(F.arrays_zip("words", "counts")).alias("place", "one")).select("shard", "lang", "place", "one.*")
    words = places.groupBy("lang", F.col("words").alias("word")).agg(
        F.sum("counts").alias("n"), F.collect_list(F.struct("shard", "place")).alias("at")).where(F.col("n") >= least)
    counted = saved(words, "frequent-words")
    numbered = file_positions(counted, "id").withColumn("id", F.col("id").cast("int"))
    words = saved(numbered.select("id", "lang", "word", "n"), "numbered-words")
    known = numbered.select("id", "at").mapInArrow(deal_numbers, "of long, places binary, ids binary")
    with batches_of(docs.sparkSession, 1000):  # a word may be in every shard
        sequences = saved(shards.select("shard", "sequence").groupBy("shard").cogroup(known.groupBy("of")).applyInArrow(
            keep_frequent_words, "shard long, sequence binary"), "frequent-sequences").select("sequence")
    sequences = sequences.where(F.octet_length("sequence") > 0)
    langs = saved(langs, "languages")
    discard(shards, counted)

    def each_sequence(batches):
        for batch in batches:
            for sequence in batch.column("sequence"):
                yield np.frombuffer(sequence.as_py(), np.int32)

    def count_pairs(batches):
        for sequence in each_sequence(batches):
            *_, (pairs, n) = count_phrases(sequence, 2)
            yield from pa.table({"pair": joined(pairs[:, 0], pairs[:, 1]), "n": n}).to_batches(1 << 16)

    pairs = sequences.mapInArrow(count_pairs, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    with batches_of(docs.sparkSession, 1):
        pairs = saved(pairs, "frequent-pairs")
    both = F.array(F.shiftright("pair", 32).cast("int"), F.col("pair").bitwiseAND(F.lit((1 << 32) - 1)).cast("int"))
    phrases = words.select(F.array("id").alias("phrase"), "n").unionByName(pairs.select(both.alias("phrase"), "n"))
    if longest > 2:
        frequent = docs.sparkSession.sparkContext.broadcast(pair_filter(pairs))

        size = sequences.agg(F.sum(F.octet_length("sequence"))).first()[0] or 0
        shares = 1 + size // 4 // SHARE_WORDS

        def count_longer(batches):
            for sequence in each_sequence(batches):
                yield from phrase_shares(cut_rare_pairs(sequence, frequent.value), longest, shares)

        longer = sequences.mapInArrow(count_longer, "share int, size int, phrases binary, counts binary").groupBy("share", "size").applyInArrow(
            lambda rows: add_counts(rows, least), "phrase array<int>, n long")
        phrases = phrases.unionByName(longer)
    with batches_of(docs.sparkSession, 1):
        return langs, words.select("id", "lang", "word"), saved(phrases, "frequent-phrases")


def collocations(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", least: int = 100, longest: int = 5,
                 share: int = 100, top: int = 2000) -> DataFrame:
    """(lang, rank, phrase, n, first, rest, words, score): each language's ``top`` phrases.

    Phrases are 2 to ``longest`` words that occur together at least ``least`` times, ``n``.  Cut in
    two, the parts occur ``first`` and ``rest`` times among the language's ``words`` words, and
    score is floor(1000 * n * words / (first * rest)).  The cut of lowest score counts, ties to
    the earliest.  A phrase is left out if a longer one holds it in ``share`` per cent of its places.
    Order: score, then ``n``, then the phrase by its bytes.

    A-Z are lower-cased.  Null texts are empty, a null language is ``und``.  Repeated rows count
    each; other columns are ignored.  Without frequent phrases there are no rows.
    """
    langs, words, counts = frequent_phrases(docs, lang_col, text_col, least, longest)
    size = F.size("phrase")
    longer = counts.where(size > 2).select("n", F.explode(F.array(F.slice("phrase", F.lit(1), size - 1), F.slice("phrase", F.lit(2), size - 1))).alias("phrase"))
    longer = longer.groupBy("phrase").agg(F.max("n").alias("longer"))
    open_ = counts.where(size > 1).join(longer, "phrase", "left").where(F.coalesce(F.col("longer") * 100 < F.col("n") * share, F.lit(True)))

    cut = open_.select("phrase", "n", F.explode(F.sequence(F.lit(1), size - 1)).alias("cut")).select(
        "phrase", "n", "cut", F.slice("phrase", F.lit(1), F.col("cut")).alias("one"), F.slice("phrase", F.col("cut") + 1, size - F.col("cut")).alias("two"))
    parts = cut.join(counts.select(F.col("phrase").alias("one"), F.col("n").alias("first")), "one").join(
        counts.select(F.col("phrase").alias("two"), F.col("n").alias("rest")), "two")
    first_word = words.select(F.col("id"), "lang").join(langs, "lang")
    parts = parts.withColumn("id", F.get("phrase", F.lit(0))).join(first_word, "id")

    def whole(column: str) -> Column:
        return F.col(column).cast("decimal(20,0)")

    score = F.call_function("div", F.lit(1000).cast("decimal(4,0)") * whole("n") * whole("words"), whole("first") * whole("rest"))
    scored = parts.select("phrase", "lang", "n", "words", F.struct(score.alias("score"), "cut", "first", "rest").alias("least")).groupBy(
        "phrase", "lang", "n", "words").agg(F.min("least").alias("least"))
    spelled = scored.select("phrase", F.posexplode("phrase").alias("at", "id")).join(words.select("id", "word"), "id").groupBy("phrase").agg(
        F.array_sort(F.collect_list(F.struct("at", F.col("word").cast("string").alias("word")))).alias("spelled"))
    result = scored.join(spelled, "phrase").select("lang", F.array_join("spelled.word", " ").alias("phrase"), "n", "least.first", "least.rest", "words", "least.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("n"), "phrase")
    return result.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "n", "first", "rest", "words", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of each language in the documents."""
    names = {"n": "a", "first": "l", "rest": "r", "words": "n"}
    found = collocations(read(spark, data_dir, "documents"))
    return found.select(*(F.col(c).alias(names.get(c, c)) for c in found.columns))
