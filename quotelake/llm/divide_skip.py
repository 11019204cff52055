"""T-occurrence search using DivideSkip (Li, Lu and Lu, 2008) over the sets in a single task.

Two optimizations keep posting lists short for near duplicates. Elements that occur in the same sets
share one list, weighted by the number of elements. Each list also stores its postings as bitmaps
over pages of 64 sets, so a single merge step or probe processes a whole page.
"""

import heapq
import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from quotelake.llm.arrays import lengths_to_segment_ids, find_run_starts, mix64

PAGE_SIZE = 64
# The paper's coefficient for the cost of a probe relative to a merge step.
_PROBE_COST = 0.0085


class InvertedList(NamedTuple):
    length: int
    weight: int
    pages: list[int]
    members: list[int]  # one bitmap per page, with one bit per set


class InvertedIndex:
    """Inverted index over a sequence of sets. A set's ID is its position in the input."""

    def __init__(self, sets: Sequence[np.ndarray]):
        elements = np.concatenate(sets)
        order = np.argsort(elements, kind="stable")
        set_ids = lengths_to_segment_ids(np.array([len(s) for s in sets]))[order]
        starts = find_run_starts(elements[order])
        lengths = np.diff(starts, append=len(order))
        signatures = np.add.reduceat(mix64(set_ids.view(np.uint64)), starts)
        _, unique_idx, weights = np.unique(
            signatures, return_index=True, return_counts=True
        )
        self._lists_of: list[list[InvertedList]] = [[] for _ in sets]
        runs = zip(
            lengths[unique_idx].tolist(), starts[unique_idx].tolist(), weights.tolist()
        )
        for length, start, weight in sorted(runs):
            if length > 1:
                self._add(set_ids[start : start + length].tolist(), weight)

    def _add(self, set_ids: list[int], weight: int) -> None:
        postings = InvertedList(len(set_ids), weight, [], [])
        for set_id in set_ids:
            page, bit = divmod(set_id, PAGE_SIZE)
            if postings.pages[-1:] != [page]:
                postings.pages.append(page)
                postings.members.append(0)
            postings.members[-1] |= 1 << bit
            self._lists_of[set_id].append(postings)

    def search(
        self, query_id: int, threshold: int, candidate_mask: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return IDs and overlap counts of sets that share ``threshold`` or more query elements.

        ``candidate_mask`` is a bitmask of the sets to consider and must exclude ``query_id``.
        """
        short_lists, long_lists = _split_long_lists(self._lists_of[query_id], threshold)
        min_weight = threshold - sum(postings.weight for postings in long_lists)
        match_ids = [np.empty(0, np.int64)]
        overlaps = [np.empty(0, np.int64)]
        num_pages = math.ceil(candidate_mask.bit_length() / PAGE_SIZE)
        for page, bitmaps, weights in _merge_skip(
            short_lists, min_weight, stop=num_pages
        ):
            page_mask = candidate_mask >> page * PAGE_SIZE & (1 << PAGE_SIZE) - 1
            counts = _count_weighted_occurrences(bitmaps, weights, page_mask)
            if counts.max() >= min_weight:
                counts += _count_weighted_occurrences(
                    *_probe(long_lists, page), page_mask
                )
                match_offsets = np.flatnonzero(counts >= threshold)
                match_ids.append(page * PAGE_SIZE + match_offsets)
                overlaps.append(counts[match_offsets])
        return np.concatenate(match_ids), np.concatenate(overlaps)


def _split_long_lists(
    lists: list[InvertedList], threshold: int
) -> tuple[list[InvertedList], list[InvertedList]]:
    """Split into short and long lists.

    The long lists' total weight stays below ``threshold``, so no match is missed.
    """
    split_idx = len(lists)
    if lists:
        budget = min(
            threshold - 1, threshold / (_PROBE_COST * math.log2(lists[-1].length) + 1)
        )
        while split_idx and lists[split_idx - 1].weight <= budget:
            split_idx -= 1
            budget -= lists[split_idx].weight
    return lists[:split_idx], lists[split_idx:]


def _merge_skip(
    lists: list[InvertedList], min_weight: int, stop: int
) -> Iterator[tuple[int, list[int], list[int]]]:
    """Yield ``(page, bitmaps, weights)`` for pages before ``stop`` that reach ``min_weight``."""
    heap = [(postings.pages[0], list_idx, 0) for list_idx, postings in enumerate(lists)]
    heapq.heapify(heap)
    while heap and heap[0][0] < stop:
        page, popped, weight = heap[0][0], [], 0
        while heap and (
            heap[0][0] == page or weight + lists[heap[0][1]].weight < min_weight
        ):
            _, list_idx, cursor = heapq.heappop(heap)
            popped.append((list_idx, cursor))
            weight += lists[list_idx].weight
        if weight >= min_weight:
            bitmaps = [lists[list_idx].members[cursor] for list_idx, cursor in popped]
            yield page, bitmaps, [lists[list_idx].weight for list_idx, _ in popped]
            next_page = page + 1
        elif heap:
            # The popped lists cannot reach min_weight alone, so skip to the next page in the heap.
            next_page = heap[0][0]
        else:
            return
        for list_idx, cursor in popped:
            pages = lists[list_idx].pages
            cursor = bisect_left(pages, next_page, cursor)
            if cursor < len(pages):
                heapq.heappush(heap, (pages[cursor], list_idx, cursor))


def _probe(lists: list[InvertedList], page: int) -> tuple[list[int], list[int]]:
    """Binary-search each list for ``page`` and return the matching bitmaps and weights."""
    bitmaps, weights = [], []
    for _, weight, pages, members in lists:
        idx = bisect_left(pages, page)
        if idx < len(pages) and pages[idx] == page:
            bitmaps.append(members[idx])
            weights.append(weight)
    return bitmaps, weights


def _count_weighted_occurrences(
    bitmaps: list[int], weights: list[int], page_mask: int
) -> np.ndarray:
    """Sum the weights of the lists containing each set in a page; 0 if not in ``page_mask``."""
    masked = np.array(bitmaps, "<u8") & np.uint64(page_mask)
    bits = np.unpackbits(masked.view(np.uint8), bitorder="little").reshape(
        -1, PAGE_SIZE
    )
    return np.array(weights, np.int64) @ bits
