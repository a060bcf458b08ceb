"""Files of token ids against the tokenizer itself."""

import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from gridframe.llm.tokens import Encoder, read_back, write


def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_pieces_equal_whole_texts():
    rng, tokenizer = random.Random(4), Tokenizer.from_file(path())
    parts = [" ", "  ", "\n", "\t", " ", " ", "\x1c", "word", "Élan", "'s", "12", "!?", "<|endoftext|>", "漢字", "🙂", "\x85", "é"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(3000)]
    got = Encoder(path(), most=50).encode(texts) + Encoder(path()).encode([])
    assert [np.frombuffer(g, "<u2").tolist() for g in got] == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_files_hold_every_document(spark, root, scratch_dir):
    docs = spark.read.parquet(f"{root}/sf0.001/documents.parquet").select("doc_id", "text")
    odd = [(-5, None), (-4, ""), (-4, ""), (None, "no id"), (10**9, "long text " * 40_000)]
    docs = docs.unionByName(spark.createDataFrame(odd, docs.schema)).repartition(5)
    write(docs, f"{scratch_dir}/a", path())
    got = sorted(map(tuple, read_back(spark, f"{scratch_dir}/a").collect()), key=lambda r: r[1])
    tokenizer, start, want = Tokenizer.from_file(path()), 0, []
    for i, text in sorted(map(tuple, docs.collect()), key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        want.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert got == want


def test_no_documents(spark, scratch_dir):
    write(spark.createDataFrame([], "doc_id long, text string"), f"{scratch_dir}/b", path())
    assert read_back(spark, f"{scratch_dir}/b").count() == 0
