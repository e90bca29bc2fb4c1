"""Suffix arrays and longest common prefix (LCP) arrays for sequences that end in a unique sentinel symbol."""

import numpy as np


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return suffix start positions in sorted order using prefix doubling. Each pass sorts only tied suffixes."""
    size = len(symbols)
    suffix_array = np.arange(size)
    rank = np.zeros(size, np.int64)
    tied = np.arange(size)
    suffixes = np.arange(size)
    keys = symbols
    prefix_len = 1
    while len(tied):
        sort_order = np.argsort(keys)
        suffixes = suffixes[sort_order]
        keys = keys[sort_order]
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        suffix_array[tied] = suffixes
        rank[suffixes] = np.maximum.accumulate(tied * is_group_start[:-1])
        still_tied = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
        tied = tied[still_tied]
        suffixes = suffixes[still_tied]
        keys = rank[suffixes] * size + rank[suffixes + prefix_len]
        prefix_len *= 2
    return suffix_array


def build_lcp_array(symbols: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix in ``suffix_array`` with its predecessor.

    Only irreducible pairs, whose preceding symbols differ, are compared. Any other pair's LCP is one less than that of
    the pair starting one symbol earlier (Kärkkäinen et al., "Permuted Longest-Common-Prefix Array", 2009).
    """
    first = symbols[suffix_array]
    preceding = symbols[suffix_array - 1]
    irreducible = np.flatnonzero(
        (first[1:] == first[:-1]) & (preceding[1:] != preceding[:-1])
    )
    curr = suffix_array[irreducible + 1]
    prev = suffix_array[irreducible]
    match_ends = np.arange(len(symbols))
    prefix_len = 1
    while len(curr):
        window = np.arange(prefix_len, 2 * prefix_len)
        differs = symbols.take(curr[:, None] + window, mode="clip") != symbols.take(
            prev[:, None] + window, mode="clip"
        )
        has_mismatch = differs.any(axis=1)
        match_ends[curr[has_mismatch]] += prefix_len + differs[has_mismatch].argmax(
            axis=1
        )
        curr = curr[~has_mismatch]
        prev = prev[~has_mismatch]
        prefix_len = 2 * prefix_len
    return np.maximum.accumulate(match_ends)[suffix_array] - suffix_array


def find_maximal_repeats(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of repeated spans that are not contained in a longer repeated span.

    The deepest LCP interval containing a suffix gives the longest repeat starting there. That repeat is maximal
    unless the one starting a symbol earlier covers it. The returned spans have increasing starts and ends.
    """
    suffix_array = build_suffix_array(symbols)
    lcp = build_lcp_array(symbols, suffix_array)
    repeat_lengths = np.empty_like(lcp)
    repeat_lengths[suffix_array] = np.maximum(lcp, np.append(lcp[1:], 0))
    starts = np.flatnonzero(
        (repeat_lengths > 0) & (repeat_lengths >= np.roll(repeat_lengths, 1))
    )
    return starts, repeat_lengths[starts]
