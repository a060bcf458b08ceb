"""Suffix arrays against plain sorting."""

import numpy as np

from gridframe.llm import suffixes
from gridframe.llm.suffixes import common_prefixes, suffix_array


def test_suffix_arrays():
    rng = np.random.default_rng(1)
    texts = [b"a", b"aa", b"ab", b"ba", b"banana", b"mississippi", b"abab" * 30, b"z" * 100, b"\x00" * 5 + b"q"]
    texts += [bytes(rng.integers(97, 97 + k, rng.integers(1, 300)).astype(np.uint8)) for k in (1, 2, 3, 26) for _ in range(60)]
    texts += [bytes(rng.choice([b"abcdefgh", b"hgfedcba", b"aaaaaaaaaaaa", b"zy"], 30).tolist()[i % 30] * 3) for i in range(9)]
    texts += [b"".join(rng.choice([b"lorem ipsum", b" dolor", b"aaaaaaaaaaaaaaaab", b"\xc3\xa9", b"\x00"], 60).tolist()) for _ in range(40)]
    for text in texts:
        codes = np.frombuffer(text, np.uint8)
        array = suffix_array(codes, len(text) + 8)
        assert array.tolist() == sorted(range(len(text)), key=lambda i: text[i:]), text
        shallow = suffix_array(codes, 16)
        assert sorted(array) == sorted(shallow)
        assert [text[i : i + 16] for i in shallow] == [text[i : i + 16] for i in array]
        shared = common_prefixes(codes, array, 24)
        for a, b in zip(array, array[1:]):
            same = next((i for i in range(24) if text[a + i : a + i + 1] != text[b + i : b + i + 1] or max(a, b) + i >= len(text)), 24)
            assert shared[b] == same // 8 * 8


def test_ranking_ends_once_the_depth_is_covered(monkeypatch):
    calls, rank = [], suffixes.rank
    monkeypatch.setattr(suffixes, "rank", lambda *keys: calls.append(1) or rank(*keys))
    suffix_array(np.frombuffer(b"abcdefgh" * 2000, np.uint8), 2000)
    assert len(calls) <= 3 + 8  # eight doublings of eight bytes pass 2000
