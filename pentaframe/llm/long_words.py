"""Segmentation of the rare words, such as separator lines or gene sequences, too long for a Spark fold.

A fold copies its state at every edge, so its run time is quadratic in the word length. This module
traverses the lattice with the same rules as :mod:`piece_lattice`, but updates its state in place.
"""

from array import array
from collections import defaultdict
from collections.abc import Iterator
from itertools import compress, pairwise

import numpy as np

from pentaframe.llm.piece_model import PieceModel


def _iter_lattice_edges(
    word: str, model: PieceModel
) -> Iterator[tuple[int, int, float]]:
    """Yield ``(start, stop, cost)`` for each piece and unknown character in a word, from left to right."""
    costs = model.costs
    max_piece_length = model.longest_piece
    for start, character in enumerate(word):
        yield start, start + 1, costs.get(character, model.unknown_cost)
        for stop in range(start + 2, min(start + max_piece_length, len(word)) + 1):
            if (cost := costs.get(word[start:stop])) is not None:
                yield start, stop, cost


def _bpe_boundaries(word: str, model: PieceModel) -> list[int]:
    endpoints_by_cost = defaultdict(lambda: array("i"))
    for start, stop, cost in _iter_lattice_edges(word, model):
        if stop - start > 1:
            endpoints_by_cost[cost].extend((start, stop))
    is_boundary = bytearray([1]) * (len(word) + 1)
    for _, endpoints in sorted(endpoints_by_cost.items()):
        for start, stop in zip(endpoints[::2], endpoints[1::2]):
            if is_boundary[start] and is_boundary[stop]:
                is_boundary[start + 1 : stop] = bytes(stop - start - 1)
    return list(compress(range(len(is_boundary)), is_boundary))


def _viterbi_boundaries(word: str, model: PieceModel) -> list[int]:
    best_costs = np.full(len(word) + 1, np.inf, np.float32)
    backpointers = np.zeros(len(word) + 1, np.int32)
    best_costs[0] = 0
    for start, stop, cost in _iter_lattice_edges(word, model):
        if (path_cost := best_costs[start] + np.float32(cost)) < best_costs[stop]:
            best_costs[stop], backpointers[stop] = path_cost, start
    boundaries = [len(word)]
    while boundaries[-1]:
        boundaries.append(int(backpointers[boundaries[-1]]))
    return boundaries[::-1]


def segment_long_word(word: str, model: PieceModel) -> list[int]:
    """Return a word's piece ids, using time and memory linear in its length."""
    ids = []
    for start, stop in pairwise(
        (_bpe_boundaries if model.is_bpe else _viterbi_boundaries)(word, model)
    ):
        if (text := word[start:stop]) in model.pieces:
            ids.append(model.pieces[text][0])
        else:
            ids.extend(model.first_byte_id + byte for byte in text.encode())
    return ids
