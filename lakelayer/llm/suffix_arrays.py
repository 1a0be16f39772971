"""Suffix arrays by induced sorting, and common prefixes of neighbours.

Suffixes are classed as smaller or larger than the next one. The leftmost of
each stretch of smaller ones are sorted first; the order of all others follows
from theirs in two linear scans over the buckets of first symbols. The scans run
bucket by bucket, so each step handles an array and not a single suffix.
"""

from __future__ import annotations

import numpy as np

from lakelayer.llm.text_arrays import RangeHashes


def _groups(symbols: np.ndarray) -> np.ndarray:
    """For ordered symbols, how many equal ones stand before each."""
    new = np.append(True, symbols[1:] != symbols[:-1])
    return np.arange(len(symbols)) - np.repeat(np.flatnonzero(new), np.diff(np.append(np.flatnonzero(new), len(symbols))))


def _induced(text: np.ndarray, smaller: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Order of all suffixes, given the leftmost-smaller ones in order within their buckets."""
    sizes = np.bincount(text)
    head = np.cumsum(sizes) - sizes
    tail = np.cumsum(sizes)
    order = np.full(len(text), -1, np.int64)
    at = head.copy()
    seeds = seeds[np.argsort(text[seeds], kind="stable")]
    seed_from = np.searchsorted(text[seeds], np.arange(len(sizes) + 1))

    def placed(found: np.ndarray, kind: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        before = found[found > 0] - 1
        before = before[smaller[before] == kind]
        symbols = text[before]
        by = np.argsort(symbols, kind="stable")
        return before[by], symbols[by], _groups(symbols[by])

    used = np.flatnonzero(sizes)
    for c in used:  # larger suffixes, from the front
        done = head[c]
        while done < at[c]:
            found, done = order[done : at[c]], at[c]
            before, symbols, rank = placed(found, False)
            if len(before):
                order[at[symbols] + rank] = before
                at += np.bincount(symbols, minlength=len(sizes))
        before, symbols, rank = placed(seeds[seed_from[c] : seed_from[c + 1]], False)
        if len(before):
            order[at[symbols] + rank] = before
            at += np.bincount(symbols, minlength=len(sizes))
    larger_end, at = at, tail.copy()
    for c in used[::-1]:  # smaller suffixes, from the back
        done = tail[c]
        while done > at[c]:
            found, done = order[at[c] : done][::-1], at[c]
            before, symbols, rank = placed(found, True)
            if len(before):
                order[at[symbols] - 1 - rank] = before
                at -= np.bincount(symbols, minlength=len(sizes))
        before, symbols, rank = placed(order[head[c] : larger_end[c]][::-1], True)
        if len(before):
            order[at[symbols] - 1 - rank] = before
            at -= np.bincount(symbols, minlength=len(sizes))
    order[0] = len(text) - 1
    return order


def _ranked(names: np.ndarray) -> np.ndarray:
    """Order of the suffixes of a string of names, by doubling the compared length."""
    rank, step = names.astype(np.int64), 1
    while True:
        following = np.zeros(len(rank), np.int64)
        following[:-step] = rank[step:] + 1
        key = rank * (len(rank) + 2) + following
        order = np.argsort(key, kind="stable")
        rank = np.empty(len(rank), np.int64)
        rank[order] = np.cumsum(np.append(False, np.diff(key[order]) != 0))
        step *= 2
        if rank[order[-1]] == len(rank) - 1 or step >= len(rank):
            return order


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order. Symbols are integers of at least 1."""
    text = np.append(symbols.astype(np.int64), 0)
    n = len(text)
    step = np.sign(np.diff(text))
    differs = np.where(step != 0, np.arange(n - 1), n - 1)
    nearest = np.minimum.accumulate(differs[::-1])[::-1]
    smaller = np.append(np.append(step, 1)[nearest] > 0, True)
    seeds = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if len(seeds) > 1:
        order = _induced(text, smaller, seeds)
        is_seed = np.zeros(n, bool)
        is_seed[seeds] = True
        order = order[is_seed[order]]
        number = np.searchsorted(seeds, order)
        ends = np.append(seeds[1:], n - 1) + 1
        content = RangeHashes(text.astype(np.uint64) + np.uint64(1)).of(seeds, ends)[number]
        names = np.empty(len(seeds), np.int64)
        names[number] = np.cumsum(np.append(False, content[1:] != content[:-1]))
        seeds = seeds[_ranked(names)]
    return _induced(text, smaller, seeds)[1:]


def common_prefixes(hashes: RangeHashes, a: np.ndarray, b: np.ndarray, limit: int) -> np.ndarray:
    """Length of the common prefix of the suffixes at a and b, up to the limit.

    Both suffixes must have at least ``limit`` symbols.
    """
    length = np.zeros(len(a), np.int64)
    step = 1 << (limit.bit_length() - 1)
    while step:
        longer = np.minimum(length + step, limit)
        same = hashes.of(a + length, a + longer) == hashes.of(b + length, b + longer)
        length = np.where(same, longer, length)
        step //= 2
    return length
