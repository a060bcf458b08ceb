"""Suffix arrays by induced sorting, with NumPy over whole buckets.

Texts are UTF-8, so bytes above 0xF4 never occur and 0xFF can fill up keys.
"""

from __future__ import annotations

import numpy as np


def smaller_type(text: np.ndarray) -> np.ndarray:
    """True where a suffix is smaller than the one after it; the last one isn't."""
    step = np.sign(np.diff(text.astype(np.int16), append=-1))
    at = np.where(step != 0, np.arange(len(text)), len(text))
    return step[np.minimum.accumulate(at[::-1])[::-1]] > 0


def words_at(text: np.ndarray) -> np.ndarray:
    """At each place its eight bytes as one number, first byte highest; zeros past the end."""
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    return np.ndarray(len(text), ">u8", padded, strides=(1,)).astype(np.uint64)


def rank(key: np.ndarray) -> np.ndarray:
    """Dense ranks by the key."""
    order = np.argsort(key)
    inner = key[order]
    new = np.zeros(len(order), bool)
    np.not_equal(inner[1:], inner[:-1], out=new[1:])
    out = np.empty(len(order), np.int64)
    out[order] = np.cumsum(new)
    return out


def sorted_leftmost(lms: np.ndarray, key: np.ndarray, depth: int) -> np.ndarray:
    """The leftmost-smaller suffixes in order of their first ``depth`` bytes.

    First the substrings from one such suffix to the next get ranks; where one is
    the beginning of another, the longer comes first.  Ranks of substrings then
    rank pairs, fours and so on, until all differ or ``depth`` is covered.
    """
    size = np.diff(lms, append=len(key)) + 1
    names, done = np.zeros(len(lms), np.int64), 0
    while done < depth:
        open_ = np.flatnonzero(size > done)
        if not len(open_):
            break
        left = np.minimum(size[open_] - done, 8).astype(np.uint64)
        fill = np.where(left < 8, np.uint64(2**64 - 1) >> (left % np.uint64(8) * np.uint64(8)), np.uint64(0))
        part = np.full(len(lms), np.uint64(2**64 - 1))
        at = lms[open_] + done
        part[open_] = np.where(at < len(key), key[np.minimum(at, len(key) - 1)], np.uint64(0)) | fill
        names = rank(names * len(lms) + rank(part)) if done else rank(part)
        done += 8
    reach = 1
    while reach < len(lms) and names.max() < len(lms) - 1 and (lms[reach:] - lms[:-reach]).min() < depth:
        after = np.concatenate([names[reach:] + 1, np.zeros(reach, np.int64)])
        names = rank(names * (len(lms) + 1) + after)
        reach *= 2
    return lms[np.argsort(names, kind="stable")]


def put(array: np.ndarray, ends: np.ndarray, bucket: np.ndarray, values: np.ndarray, way: int) -> None:
    """Append values to their buckets, upwards (1) or downwards (-1), in the order given."""
    order = np.argsort(bucket, kind="stable")
    counts = np.bincount(bucket, minlength=256)
    within = np.arange(len(values)) - np.repeat(np.cumsum(counts) - counts, counts)
    array[ends[bucket[order]] + way * within] = values[order]
    ends += way * counts


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """All suffixes of a byte array, ordered by their first ``depth`` bytes at least."""
    n = len(text)
    smaller = smaller_type(text)
    lms = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    counts = np.bincount(text, minlength=256)
    heads, tails = np.cumsum(counts) - counts, np.cumsum(counts) - 1
    larger = np.bincount(text[~smaller], minlength=256)
    array = np.full(n, -1, np.int64)
    ordered = sorted_leftmost(lms, words_at(text), depth) if len(lms) else lms
    starts = np.searchsorted(text[ordered], np.arange(257))

    free = heads.copy()
    put(array, free, text[n - 1 :], np.array([n - 1]), 1)  # the last suffix follows the end of the text
    for c in np.flatnonzero(counts):  # larger suffixes, from what stands before them in order
        at = heads[c]
        while True:
            block = array[at : free[c]] if at < free[c] else None
            if block is None:
                break
            at = free[c]
            before = block[block > 0] - 1
            before = before[~smaller[before]]
            put(array, free, text[before], before, 1)
        before = ordered[starts[c] : starts[c + 1]] - 1
        put(array, free, text[before], before, 1)
    free = tails.copy()
    for c in np.flatnonzero(counts)[::-1]:  # smaller suffixes, from what stands after them
        at = tails[c]
        while at > free[c] or at == tails[c]:
            block = array[free[c] + 1 : at + 1][::-1]
            if not len(block):
                break
            at = free[c]
            before = block[block > 0] - 1
            before = before[smaller[before]]
            put(array, free, text[before], before, -1)
        block = array[heads[c] : heads[c] + larger[c]][::-1]
        before = block[block > 0] - 1
        before = before[smaller[before]]
        put(array, free, text[before], before, -1)
    return array


def common_prefixes(text: np.ndarray, array: np.ndarray, most: int) -> np.ndarray:
    """By place in the text, the bytes a suffix shares with the one before it in order,
    in whole steps of eight and at most ``most``, a multiple of eight."""
    key, out = np.append(words_at(text), np.zeros(most, np.uint64)), np.zeros(len(text), np.int64)
    a, b = array[:-1], array[1:]
    inside = (len(text) - np.maximum(a, b)) // 8 * 8
    for done in range(0, most, 8):
        same = np.flatnonzero(key[a + done] == key[b + done])
        a, b = a[same], b[same]
        out[b] = done + 8
    out[array[1:]] = np.minimum(out[array[1:]], inside)
    return out
