"""Brute-force reference implementations of the corpus operators. Inputs are texts or vectors keyed by ID."""

import math
import re
from collections import Counter
from collections.abc import Callable
from itertools import combinations

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def split_words(text: str | None) -> list[str]:
    return WORD_PATTERN.findall(text or "")


def remove_repeated_bytes(
    texts: dict, window_size: int
) -> dict[int, tuple[int, int, int, bytes]]:
    """Return (total byte count, removed byte count, removed span count, kept bytes) for each document."""
    encoded_texts = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    window_counts = Counter(
        data[i : i + window_size]
        for data in encoded_texts.values()
        for i in range(len(data) - window_size + 1)
    )
    results = {}
    for doc_id, data in encoded_texts.items():
        removed_mask = bytearray(len(data))
        for i in range(len(data) - window_size + 1):
            if window_counts[data[i : i + window_size]] > 1:
                removed_mask[i : i + window_size] = b"\1" * window_size
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        results[doc_id] = (
            len(data),
            sum(removed_mask),
            (b"\0" + removed_mask).count(b"\0\1"),
            kept_bytes,
        )
    return results


def without_repeated_windows(
    texts: dict, window_size: int
) -> dict[int, tuple[int, int, str]]:
    """Return (total word count, removed word count, kept text) for each document."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        words, removed_positions = split_words(texts[doc_id]), set()
        for i in range(len(words) - window_size + 1):
            ngram = tuple(words[i : i + window_size])
            if ngram in seen:
                removed_positions.update(range(i, i + window_size))
            seen.add(ngram)
        kept_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        results[doc_id] = (len(words), len(removed_positions), kept_text)
    return results


def maximal_repeats(
    passages: list[bytes], least: int
) -> dict[bytes, set[tuple[int, int]]]:
    """Map each left- and right-maximal repeat of at least `least` bytes to its (passage index, offset) positions."""
    positions_by_substring = {}
    for row, data in enumerate(passages):
        for start, end in combinations(range(len(data) + 1), 2):
            if end - start >= least:
                positions_by_substring.setdefault(data[start:end], set()).add(
                    (row, start)
                )

    def is_maximal_at(positions: set, offset: int) -> bool:
        adjacent_bytes = [
            passages[row][i + offset] if 0 <= i + offset < len(passages[row]) else None
            for row, i in positions
        ]
        return None in adjacent_bytes or len(set(adjacent_bytes)) > 1

    return {
        substring: positions
        for substring, positions in positions_by_substring.items()
        if len(positions) > 1
        and is_maximal_at(positions, -1)
        and is_maximal_at(positions, len(substring))
    }


def find_connected_components(
    nodes: dict, has_edge: Callable
) -> dict[int, tuple[int, int]]:
    """Return each node's degree and the smallest ID in its connected component."""
    degrees, component_ids = Counter(), {key: key for key in nodes}
    for left, right in combinations(nodes, 2):
        if has_edge(nodes[left], nodes[right]):
            degrees.update((left, right))
            min_id, max_id = sorted((component_ids[left], component_ids[right]))
            if min_id != max_id:
                component_ids = {
                    key: min_id if value == max_id else value
                    for key, value in component_ids.items()
                }
    return {key: (degrees[key], component_ids[key]) for key in nodes}


def find_jaccard_components(
    texts: dict, shingle_size: int = 5, threshold: float = 0.8
) -> dict[int, tuple[int, int]]:
    def build_shingles(words: list[str]) -> set[str]:
        return {
            " ".join(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size, 0) + 1)
        } - {""}

    def is_similar(left: set, right: set) -> bool:
        overlap = len(left & right)
        return overlap > 0 and overlap / (len(left) + len(right) - overlap) >= threshold

    return find_connected_components(
        {doc_id: build_shingles(split_words(text)) for doc_id, text in texts.items()},
        is_similar,
    )


def find_cosine_components(
    labelled_vectors: dict, least: float
) -> dict[int, tuple[int, int]]:
    def is_valid(label, vector) -> bool:
        return (
            label is not None
            and bool(vector)
            and None not in vector
            and 0 < math.hypot(*vector) < math.inf
        )

    def is_similar(left, right) -> bool:
        if not (
            left and right and left[0] == right[0] and len(left[1]) == len(right[1])
        ):
            return False
        return (
            math.sumprod(left[1], right[1])
            / math.hypot(*left[1])
            / math.hypot(*right[1])
            >= least
        )

    return find_connected_components(
        {key: row if is_valid(*row) else None for key, row in labelled_vectors.items()},
        is_similar,
    )
