"""Find long token runs shared by multiple pages, using a suffix array over all pages."""

import numpy as np

from riskframe.llm.ragged import Ragged, run_bounds


def build_suffix_array(tokens: np.ndarray, depth: int) -> Ragged:
    """Return suffix start offsets in sorted order, grouped into rows that share a prefix of ``depth`` tokens.

    Uses prefix doubling (Manber and Myers, 1990) and stops at ``depth``, since further sorting would only
    reorder suffixes within a row. Within each row, suffixes remain ordered by start offset.
    """
    n, prefix_length = len(tokens), 1
    order, bounds = _sort_and_group(tokens, np.arange(n))
    while prefix_length < depth and len(bounds) <= n:
        ranks = np.empty(n, np.int64)
        ranks[order] = Ragged(order, bounds).owners() + 1
        step = min(prefix_length, depth - prefix_length)
        # Subtracting ``step`` from the offsets sorts by the second half, leaving only a stable sort by the first half.
        by_second_half = np.concatenate(
            [np.arange(max(n - step, 0), n), order[order >= step] - step]
        )
        order, _ = _sort_and_group(ranks, by_second_half)
        bounds = run_bounds(ranks[order], np.pad(ranks, (0, step))[order + step])
        prefix_length += step
    return Ragged(order, bounds)


def count_pages_sharing_runs(pages: Ragged, min_run: int) -> Ragged:
    """Return each token's maximum page count over covering runs of at least ``min_run`` tokens, or 1 if unshared."""
    # End each page with a unique sentinel token so that shared runs cannot cross page boundaries.
    stream = pages.append_to_each(0)
    sentinel_indices = stream.bounds[1:] - 1
    stream.values[sentinel_indices] = (
        pages.values.max(initial=0) + 1 + np.arange(pages.rows)
    )
    suffixes = build_suffix_array(stream.values, min_run)

    page_indices = stream.owners()[suffixes.values]
    is_new_page = np.append(True, page_indices[1:] != page_indices[:-1])
    is_new_page[suffixes.bounds[:-1]] = True
    page_counts = np.empty(len(page_indices), np.int32)
    page_counts[suffixes.values] = np.repeat(
        Ragged(is_new_page, suffixes.bounds).sums(), suffixes.lengths
    )

    max_counts = page_counts.copy()
    for offset in range(1, min_run):
        np.maximum(max_counts[offset:], page_counts[:-offset], out=max_counts[offset:])
    return Ragged(np.delete(max_counts, sentinel_indices), pages.bounds)


def _sort_and_group(
    keys: np.ndarray, order: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``order`` stably sorted by key, and the bounds of each group of equal keys.

    Sorting packed (key, index) pairs is faster than an argsort.
    """
    packed = np.sort(keys[order].astype(np.int64) << 32 | np.arange(len(order)))
    return order[packed & 0xFFFFFFFF], run_bounds(packed >> 32)
