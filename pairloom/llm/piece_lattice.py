"""Segment batches of words into vocabulary pieces with a vectorised Viterbi search in NumPy.

For a unigram model, the best path maximises the sum of piece scores. A BPE model has no such scores, but its output is
the only path on which no two adjacent pieces would have merged differently (Berglund and van der Merwe 2023).
The same search therefore handles BPE once all other transitions are ruled out.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import islice

import numpy as np
import pandas as pd

from pairloom.llm.hashing import BASE
from pairloom.llm.ragged import Ragged, run_bounds

NO_PIECE = -1
# An out-of-vocabulary character scores this much below the lowest-scoring piece.
UNKNOWN_PENALTY = 10
# Very few words are longer than this, so further vectorised steps would usually process only one word.
_JOINT_STEPS = 512
_NEVER = np.iinfo(np.int32).max


class PieceLattice:
    """Viterbi subword segmenter. ``pieces`` maps piece strings to ids, and ``scores`` is indexed by id."""

    def __init__(self, pieces: Mapping[str, int], scores: np.ndarray, by_merges: bool):
        self._keys = _PieceKeys(pieces)
        self._merges = _Merges(pieces, scores) if by_merges else None
        self._scores = np.append(
            scores, scores[list(pieces.values())].min() - UNKNOWN_PENALTY
        ).astype(float)

    def segment(self, words: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Segment words given as code points. Return each piece's end position and id (``NO_PIECE`` if unknown)."""
        candidates = self._keys.ending_at(words)
        lengths = words.lengths
        best_score = np.zeros(len(words.values))
        last_piece = np.full(len(words.values), NO_PIECE)
        last_length = np.ones(len(words.values), np.int64)
        for step, positions in enumerate(
            islice(_iter_char_positions(words), _JOINT_STEPS)
        ):
            step_candidates = candidates[positions, : step + 1]
            has_edge = step_candidates != NO_PIECE
            has_edge[:, 0] = True
            rows, columns = np.nonzero(has_edge)
            pieces = step_candidates[rows, columns]
            prev_positions = positions[rows] - columns - 1
            is_first = columns == step
            transition_scores = self._gains(
                np.where(is_first, NO_PIECE, last_piece[prev_positions]), pieces
            )
            path_scores = np.full(step_candidates.shape, -np.inf)
            path_scores[rows, columns] = (
                np.where(is_first, 0, best_score[prev_positions]) + transition_scores
            )
            # Break ties in favour of the longest final piece.
            best_columns = (
                path_scores.shape[1] - 1 - path_scores[:, ::-1].argmax(axis=1)
            )
            best_idx = np.arange(len(positions)), best_columns
            best_score[positions], last_piece[positions], last_length[positions] = (
                path_scores[best_idx],
                step_candidates[best_idx],
                best_columns + 1,
            )
        for word_idx in np.flatnonzero(lengths > _JOINT_STEPS):
            tail_positions = range(
                words.offsets[word_idx] + _JOINT_STEPS, words.offsets[word_idx + 1]
            )
            self._advance_alone(
                tail_positions,
                candidates,
                *map(memoryview, (best_score, last_piece, last_length)),
            )

        is_end = np.zeros(len(words.values), bool)
        positions = words.offsets[1:][lengths > 0] - 1
        remaining = lengths[lengths > 0]
        while len(positions):
            is_end[positions] = True
            remaining = remaining - last_length[positions]
            positions = positions - last_length[positions]
            positions = positions[remaining > 0]
            remaining = remaining[remaining > 0]
        return np.flatnonzero(is_end), last_piece[is_end]

    def _gains(self, before: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """Return the transition score of each piece, given the preceding piece in ``before``."""
        return (
            self._merges.allow(before, pieces) - 1.0
            if self._merges
            else self._scores[pieces]
        )

    def _advance_alone(
        self,
        positions: range,
        candidates: np.ndarray,
        best_score: memoryview,
        last_piece: memoryview,
        last_length: memoryview,
    ) -> None:
        """Continue the Viterbi forward pass over the rest of one very long word using a scalar loop."""
        score_cache: dict[tuple[int, int], float] = {}
        for position in positions:
            paths = []
            for length, piece in enumerate(candidates[position].tolist(), 1):
                if piece != NO_PIECE or length == 1:
                    pair = last_piece[position - length], piece
                    if pair not in score_cache:
                        score_cache[pair] = self._gains(*np.array([pair]).T).item()
                    paths.append(
                        (
                            best_score[position - length] + score_cache[pair],
                            length,
                            piece,
                        )
                    )
            best_score[position], last_length[position], last_piece[position] = max(
                paths
            )


def _iter_char_positions(words: Ragged) -> Iterator[np.ndarray]:
    """Yield the positions of every word's first character, then second, and so on, skipping words that have ended."""
    longest_first = np.argsort(-words.lengths, kind="stable")
    starts = words.offsets[longest_first]
    lengths = words.lengths[longest_first]
    step = 0
    for n_words in run_bounds(lengths)[:0:-1]:
        while step < lengths[n_words - 1]:
            yield starts[:n_words] + step
            step += 1


class _PieceKeys:
    """Sorted hash index of pieces and their suffixes, so a substring is extended only while it can match a piece."""

    def __init__(self, pieces: Mapping[str, int]):
        self._longest = max(map(len, pieces))
        hashes = {"": 1}
        for suffix in sorted(
            {piece[i:] for piece in pieces for i in range(len(piece))}, key=len
        ):
            hashes[suffix] = (hashes[suffix[1:]] * BASE + ord(suffix[0])) % (1 << 64)
        if len(set(hashes.values())) < len(hashes):
            raise ValueError("Two pieces of the vocabulary have the same hash.")
        suffixes = sorted(filter(None, hashes), key=hashes.get)
        self._hashes = np.array([hashes[suffix] for suffix in suffixes], np.uint64)
        self._initials = np.array([ord(suffix[0]) for suffix in suffixes], np.uint32)
        self._pieces = np.array(
            [pieces.get(suffix, NO_PIECE) for suffix in suffixes], np.int32
        )

    def ending_at(self, words: Ragged) -> np.ndarray:
        """Return the ids of the pieces ending at each position, with one column per piece length.

        There are no false positives: if the first characters match, equal hashes imply that the remaining suffixes
        also have equal hashes.
        """
        matches = np.full((len(words.values), self._longest), NO_PIECE, np.int32)
        word_starts = np.repeat(words.offsets[:-1], words.lengths)
        ends = np.arange(len(words.values))
        hashes = np.ones(len(words.values), np.uint64)
        for lookback in range(self._longest):
            first_chars = words.values[ends - lookback]
            hashes = hashes * np.uint64(BASE) + first_chars
            indices, is_match = _search_sorted_keys(self._hashes, hashes)
            is_match &= self._initials[indices] == first_chars
            matches[ends[is_match], lookback] = self._pieces[indices[is_match]]
            can_extend = is_match & (ends - lookback > word_starts[ends])
            ends = ends[can_extend]
            hashes = hashes[can_extend]
        return matches


class _Merges:
    """BPE merge table holding each piece's final merge and its rank. Index -1 represents ``NO_PIECE``."""

    def __init__(self, pieces: Mapping[str, int], scores: np.ndarray):
        self._radix = len(scores) + 1
        ranks = np.unique(-scores, return_inverse=True)[1].tolist()
        self._left, self._right, self._born = np.full((3, self._radix), -1)
        self._is_built = np.ones(self._radix, bool)
        merges = {-self._radix - 2: _NEVER}
        for piece, piece_id in pieces.items():
            parts, last_rank = list(piece), -1
            for i in range(1, len(piece)):
                if piece[:i] in pieces and piece[i:] in pieces:
                    merges[pieces[piece[:i]] * self._radix + pieces[piece[i:]]] = ranks[
                        piece_id
                    ]
            while candidate_merges := [
                (ranks[pieces[a + b]], i)
                for i, (a, b) in enumerate(zip(parts, parts[1:]))
                if a + b in pieces
            ]:
                rank, i = min(candidate_merges)
                if (
                    rank < last_rank
                    or parts[i] not in pieces
                    or parts[i + 1] not in pieces
                ):
                    raise ValueError(
                        f"The piece {piece!r} is not built from earlier pieces."
                    )
                self._left[piece_id], self._right[piece_id], last_rank = (
                    pieces[parts[i]],
                    pieces[parts[i + 1]],
                    rank,
                )
                parts[i : i + 2] = [parts[i] + parts[i + 1]]
            self._born[piece_id], self._is_built[piece_id] = last_rank, len(parts) == 1
        self._pairs, self._ranks = np.array(sorted(merges.items())).T.copy()

    def allow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether BPE-encoding each pair's concatenated text yields exactly those two pieces.

        Merges are undone in reverse order. A pair is rejected if, at any step, the two parts at the boundary have a
        merge that would apply before the next merge on either side. For equal ranks, the leftmost merge applies first.
        """
        inverse, pairs = pd.factorize((left + 1) * self._radix + right + 1)
        left, right = pairs // self._radix - 1, pairs % self._radix - 1
        allowed = self._is_built[right]
        active = np.flatnonzero(allowed & (left != NO_PIECE) & (right != NO_PIECE))
        left, right, (left_next_rank, right_next_rank) = (
            left[active],
            right[active],
            np.full((2, len(active)), _NEVER),
        )
        while len(active):
            merge_idx, can_merge = _search_sorted_keys(
                self._pairs, left * self._radix + right
            )
            crosses_boundary = (
                can_merge
                & (self._ranks[merge_idx] < left_next_rank)
                & (self._ranks[merge_idx] <= right_next_rank)
            )
            allowed[active[crosses_boundary]] = False
            left_rank = self._born[left]
            right_rank = self._born[right]
            undo_left = left_rank > right_rank
            left, left_next_rank = np.where(
                undo_left, self._right[left], left
            ), np.where(undo_left, left_rank, left_next_rank)
            right = np.where(undo_left, right, self._left[right])
            right_next_rank = np.where(undo_left, right_next_rank, right_rank)
            unresolved = np.flatnonzero(
                ~crosses_boundary & (np.maximum(left_rank, right_rank) >= 0)
            )
            active, left, right, left_next_rank, right_next_rank = (
                x[unresolved]
                for x in (active, left, right, left_next_rank, right_next_rank)
            )
        return allowed[inverse]


def _search_sorted_keys(
    keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary-search sorted ``keys`` for each value, returning the clamped insertion indices and a match mask."""
    inverse, unique_values = pd.factorize(values)
    indices = np.minimum(np.searchsorted(keys, unique_values), len(keys) - 1)[inverse]
    return indices, keys[indices] == values
