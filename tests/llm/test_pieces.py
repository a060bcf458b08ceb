"""Ids against those of the sentencepiece library, and exact round trips."""

import os
import random

import numpy as np
import pyarrow as pa
import sentencepiece

from gridframe.llm.pieces import OWN_SPACE, SPACE, Pieces, encode


def test_documents(spark, root):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    docs = spark.read.parquet(f"{root}/sf0.001/documents.parquet").select("doc_id", "text")
    odd = [None, "", " ", "  two  spaces ", "line\nfeed\ttab", "漢字🙂\x00", "=" * 40, " " * 300, "word", "don't  re-enter 2,024 times...",
           "internationalisation", "Привет, мир", "    def f(x):\n        return x", "\u0301 a\u0301"]
    rows = [tuple(r) for r in docs.collect()] + [(10**6 + i, t) for i, t in enumerate(odd)] + [(None, "word word"), (10**6 + 8, "word")]
    table = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, ids int")
    got = encode(table, model, frequent=50).collect()
    assert all(r.exact for r in got)
    assert sorted((str(r.id), r.ids) for r in got) == sorted((str(i), library.encode(t or "")) for i, t in rows)
    assert encode(table.limit(0), model).count() == 0


def test_marks_of_spaces_survive(spark):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    table = spark.createDataFrame([(1, f"{SPACE}own {SPACE}{SPACE}"), (2, "a" * 60 + SPACE)], "doc_id long, text string")
    assert [r.exact for r in encode(table, model).collect()] == [True] * 2


def test_long_chains_have_the_ids_of_the_library(spark):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    rng = random.Random(2)
    texts = ["x" * 5000, "=" * 5001, "a" * 60, "Donaudampfschifffahrtselektrizitätenhauptbetriebswerkbauunterbeamtengesellschaften " * 3,
             *("".join(rng.choices("theinrsaoe", k=rng.randrange(40, 3000))) for _ in range(40)), "".join(rng.choices("日本語のテキスト中文字", k=900))]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = encode(table, model, frequent=5).orderBy("id").collect()
    assert all(r.exact for r in got)
    assert [r.ids for r in got] == [library.encode(t) for t in texts]


def test_many_texts_are_cut_and_decoded_at_once():
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library, pieces = sentencepiece.SentencePieceProcessor(model_file=model), Pieces(model)
    texts = ["", "two words", "漢字🙂 é", "", f"own {SPACE}", " ", ""]
    found, sizes = pieces.fragments(pa.array(texts))
    ends = np.cumsum(sizes)
    joined = ["".join(found[a:b].to_pylist()) for a, b in zip([0, *ends], ends)]
    assert joined == [t and SPACE + t.replace(SPACE, OWN_SPACE).replace(" ", SPACE) for t in texts]
    assert found.to_pylist()[:2] == ["▁two", "▁words"] and len(found) == ends[-1]
    ids = [library.encode(t) for t in texts if SPACE not in t]
    assert pieces.decode(np.concatenate(ids).astype(np.int32), np.cumsum([len(i) for i in ids])) == [t.encode() for t in texts if SPACE not in t]
