"""Brute-force reference implementations of the corpus operators."""

import re
from collections import defaultdict
from itertools import combinations, groupby

_ASCII_LOWER = {
    code_point: code_point + 32 for code_point in range(ord("A"), ord("Z") + 1)
}


def split_words(text: str | None, lower: bool = False) -> list[str]:
    text = text or ""
    return re.findall(
        r"[^\x20\x09-\x0D]+", text.translate(_ASCII_LOWER) if lower else text
    )


def build_shingles(text: str | None, shingle_size: int = 5) -> set[tuple]:
    words = split_words(text, lower=True)
    return (
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
        }
        if words
        else set()
    )


def find_similar_pairs(
    sets: list[set], threshold_pct: int = 80
) -> list[tuple[int, int]]:
    return [
        (left, right)
        for (left, left_set), (right, right_set) in combinations(enumerate(sets), 2)
        if (overlap := len(left_set & right_set))
        and 100 * overlap >= threshold_pct * (len(left_set) + len(right_set) - overlap)
    ]


def find_duplicate_groups(
    rows: list[tuple], shingle_size: int = 5, threshold_pct: int = 80
) -> list[tuple]:
    """Return (doc_id, n_shingles, component_id, component_size) for each (doc_id, text) row."""
    shingle_sets = [build_shingles(text, shingle_size) for _, text in rows]
    groups = [{i} for i in range(len(rows))]
    for left, right in find_similar_pairs(shingle_sets, threshold_pct):
        if groups[left] is not groups[right]:
            merged = groups[left] | groups[right]
            for i in merged:
                groups[i] = merged
    min_ids = [
        min((rows[i][0] for i in group if rows[i][0] is not None), default=None)
        for group in groups
    ]
    return [
        (row[0], len(shingles), min_id, len(group))
        for row, shingles, min_id, group in zip(rows, shingle_sets, min_ids, groups)
    ]


def remove_repeated_substrings(rows: list[tuple], window_size: int = 50) -> list[tuple]:
    """Return (doc_id, n_bytes, n_removed, spans, kept) for each (doc_id, text) row."""
    texts_by_id = defaultdict(list)
    for doc_id, text in rows:
        texts_by_id[doc_id].append((text or "").encode())
    seen, result = set(), []
    for doc_id in sorted(texts_by_id, key=lambda doc_id: (doc_id is None, doc_id)):
        windows = [
            [data[i : i + window_size] for i in range(len(data) - window_size + 1)]
            for data in texts_by_id[doc_id]
        ]
        for data, doc_windows in zip(texts_by_id[doc_id], windows):
            is_removed = bytearray(len(data))
            for i, window in enumerate(doc_windows):
                if window in seen:
                    is_removed[i : i + window_size] = b"\1" * window_size
            removed_runs = [
                list(run)
                for removed, run in groupby(range(len(data)), is_removed.__getitem__)
                if removed
            ]
            retained_bytes = bytes(
                byte for byte, removed in zip(data, is_removed) if not removed
            )
            result.append(
                (
                    doc_id,
                    len(data),
                    sum(is_removed),
                    [(run[0], run[-1] + 1) for run in removed_runs],
                    retained_bytes,
                )
            )
        seen.update(*windows)
    return result
