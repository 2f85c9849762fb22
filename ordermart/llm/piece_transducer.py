"""A SentencePiece model as a weighted transducer from characters to piece ids, over the tropical semiring.

The normaliser gives the normal form of an input, in which each space stands for a space mark. The lexicon is a trie
that writes a piece on returning to its root, with a fallback arc that writes the bytes of any character that is no
piece. The marking of spaces is composed into it once, when the model is compiled. Composing the result with the normal
form gives a lattice of all its segmentations, whose shortest path is the encoding.

For a unigram model an arc weighs minus its piece's log probability. The scores of a BPE model are only merge ranks,
and their sum would choose other pieces than the merges do. But a segmentation is the one that merging gives exactly
if no merge would cross between any two neighbouring pieces (Berglund, Martens and van der Merwe, "Constructing a BPE
tokenization DFA", 2024). So the state holds the last piece, and an arc that cannot follow it weighs infinity.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd

from ordermart.llm.batches import offsets
from ordermart.llm.piece_model import BYTE, NORMAL, SPACE_MARK, PieceModel
from ordermart.llm.piece_normaliser import Normaliser

CODE_POINT_BITS = 21
# Delimits the inputs in a batch. It is not a valid code point, so no arc matches it.
SEPARATOR = (1 << CODE_POINT_BITS) - 1
FALLBACK_PENALTY = 10.0
MEMO_SLOTS = 1_048_573


def _pack_pair(first: int | np.ndarray, second: int | np.ndarray) -> int | np.ndarray:
    return first << CODE_POINT_BITS | second


def _lookup(table: pd.Series, keys: np.ndarray, default: float) -> np.ndarray:
    indices = table.index.get_indexer(keys)
    return np.append(table.to_numpy(), default)[indices]


class MergeConstraint:
    """Determines which BPE pieces can be adjacent, based on the merges that build each piece from its characters."""

    def __init__(self, model: PieceModel, ids: dict[str, int]):
        if not set("".join(ids)) <= ids.keys():
            raise ValueError(
                "a BPE model must have a piece for every character of its pieces"
            )
        ranks = {piece: -model.scores[piece_id] for piece, piece_id in ids.items()}
        splits = ((piece[:i], piece[i:]) for piece in ids for i in range(1, len(piece)))
        merges = {
            _pack_pair(ids[a], ids[b]): ranks[a + b]
            for a, b in splits
            if a in ids and b in ids
        }
        self.merge_ranks = pd.Series(merges, dtype=float)
        # Indexed by piece and merge step: first part, last part and next merge rank. The last row means "no piece".
        shape = (len(model.pieces) + 1, max(map(len, ids)))
        self.first, self.last = np.full((2, *shape), len(model.pieces), np.int32)
        self.next_rank = np.full(shape, np.inf, np.float32)
        self.reachable = {
            piece for piece in ids if self._record_merges(piece, ids, ranks)
        }
        self._memo = None

    def _record_merges(
        self, piece: str, ids: dict[str, int], ranks: dict[str, float]
    ) -> bool:
        """Record each merge step for the piece and return whether its characters merge into the full piece."""
        parts, row = list(piece), ids[piece]
        for step in range(len(piece)):
            candidates = [
                (ranks[a + b], i)
                for i, (a, b) in enumerate(pairwise(parts))
                if a + b in ranks
            ]
            self.first[row, step], self.last[row, step] = ids[parts[0]], ids[parts[-1]]
            if not candidates:
                break
            self.next_rank[row, step], i = min(candidates)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return len(parts) == 1

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay each pair's merges by rank, leftmost first, and return True where no merge crosses the boundary."""
        is_separate = np.ones(len(left), bool)
        pending = np.arange(len(left))
        left_step, right_step = np.zeros((2, len(left)), int)
        while len(pending):
            left_idx = (left[pending], left_step)
            right_idx = (right[pending], right_step)
            left_rank = self.next_rank[left_idx]
            right_rank = self.next_rank[right_idx]
            cross_rank = _lookup(
                self.merge_ranks,
                _pack_pair(self.last[left_idx].astype(int), self.first[right_idx]),
                np.inf,
            )
            crosses = (cross_rank < left_rank) & (cross_rank <= right_rank)
            advance_left = left_rank <= right_rank
            is_separate[pending[crosses]] = False
            is_active = ~crosses & np.isfinite(np.minimum(left_rank, right_rank))
            left_step = (left_step + advance_left)[is_active]
            right_step = (right_step + ~advance_left)[is_active]
            pending = pending[is_active]
        return is_separate

    def allows(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each ``right`` can follow its ``left``, computing results lazily into a fixed-size cache."""
        if self._memo is None:
            self._memo = np.full(MEMO_SLOTS, -2)
        pairs = _pack_pair(left, right)
        cached = self._memo[pairs % MEMO_SLOTS]
        cache_misses = np.flatnonzero(cached >> 1 != pairs)
        if len(cache_misses):
            new_pairs, inverse = np.unique(pairs[cache_misses], return_inverse=True)
            entries = new_pairs << 1 | self._stay_apart(
                new_pairs >> CODE_POINT_BITS, new_pairs & SEPARATOR
            )
            self._memo[new_pairs % MEMO_SLOTS], cached[cache_misses] = (
                entries,
                entries[inverse],
            )
        return (cached & 1).astype(bool)


@dataclass(frozen=True)
class Lattice:
    """Arcs between input positions, each emitting one piece."""

    source: np.ndarray
    target: np.ndarray
    piece: np.ndarray


class PieceTransducer:
    """A compiled model. The ``fallback`` id, one past the vocabulary, marks a character to be encoded as bytes."""

    def __init__(self, model: PieceModel):
        ids = {
            piece: i for i, piece in enumerate(model.pieces) if model.types[i] == NORMAL
        }
        self.constraint = MergeConstraint(model, ids) if model.is_bpe else None
        self.normaliser = Normaliser(model)
        self.fallback = len(model.pieces)
        costs = np.ones(len(model.pieces)) if model.is_bpe else -np.array(model.scores)
        self.weights = np.append(
            costs, costs[list(ids.values())].max() + FALLBACK_PENALTY
        )
        byte_pieces = {
            piece: i for i, piece in enumerate(model.pieces) if model.types[i] == BYTE
        }
        self.byte_ids = np.array(
            [byte_pieces[f"<0x{byte:02X}>"] for byte in range(256)], np.int32
        )
        self.keeps_words_apart = not any(
            SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in ids
        )
        arcs, outputs = {}, [-1]
        for piece in sorted(self.constraint.reachable if self.constraint else ids):
            state = 0
            for character in piece:
                state = arcs.setdefault(_pack_pair(state, ord(character)), len(outputs))
                outputs += [-1] * (state == len(outputs))
            outputs[state] = ids[piece]
        space_arcs = {
            arc: state
            for arc, state in arcs.items()
            if arc & SEPARATOR == ord(SPACE_MARK)
        }
        self.arcs = pd.Series(
            arcs
            | {
                _pack_pair(arc >> CODE_POINT_BITS, ord(" ")): state
                for arc, state in space_arcs.items()
            }
        )
        self.outputs = np.array(outputs)

    def compose(self, symbols: np.ndarray) -> Lattice:
        """Build the lattice by traversing the trie from all positions at once. The last symbol must be a separator."""
        source = np.arange(len(symbols))
        state = np.zeros(len(symbols), int)
        arcs_by_depth = []
        while len(source):
            depth = len(arcs_by_depth)
            state = _lookup(self.arcs, _pack_pair(state, symbols[source + depth]), 0)
            piece = self.outputs[state]
            if depth == 0:
                piece[(piece < 0) & (symbols != SEPARATOR)] = self.fallback
            matched = np.flatnonzero(piece >= 0)
            active = np.flatnonzero(state)
            arcs_by_depth.append(
                (source[matched], source[matched] + depth + 1, piece[matched])
            )
            source, state = source[active], state[active]
        return Lattice(*map(np.concatenate, zip(*arcs_by_depth, strict=True)))

    def shortest_path(self, lattice: Lattice, num_positions: int) -> np.ndarray:
        """Return the piece starting at each position on the shortest path, or -1 where none starts.

        A cut point is a position that no arc spans. It lies on every path, so the segments between cut points are
        searched in parallel. One state per position suffices: unigram weights do not depend on the last piece, and
        in a BPE lattice only one path to each position has finite weight.
        """
        positions = np.arange(num_positions)
        max_target = np.zeros(num_positions + 1, int)
        np.maximum.at(max_target, lattice.source + 1, lattice.target)
        is_cut = np.maximum.accumulate(max_target[:-1]) <= positions
        depth = (positions - np.maximum.accumulate(positions * is_cut))[
            lattice.target - 1
        ]
        order = np.argsort(
            depth.astype(np.min_scalar_type(depth.max(initial=0))), kind="stable"
        )
        # Each cut point starts a segment at distance 0 and has a separate end state for the preceding segment.
        end_state = np.where(is_cut, positions + num_positions, positions)
        distance = np.concatenate(
            [np.where(is_cut, 0, np.inf), np.full(num_positions, np.inf)]
        )
        last_piece = np.full(2 * num_positions, self.fallback)
        backpointers = np.full(2 * num_positions, -1)
        for start, end in pairwise(offsets(np.bincount(depth)).tolist()):
            arcs = order[start:end]
            source = lattice.source[arcs]
            target = end_state[lattice.target[arcs]]
            piece = lattice.piece[arcs]
            if self.constraint:
                allowed = np.flatnonzero(
                    self.constraint.allows(last_piece[source], piece)
                )
                source = source[allowed]
                target = target[allowed]
                piece = piece[allowed]
            path_cost = distance[source] + self.weights[piece]
            np.minimum.at(distance, target, path_cost)
            is_best = path_cost == distance[target]
            last_piece[target[is_best]], backpointers[target[is_best]] = (
                piece[is_best],
                source[is_best],
            )
        path = np.full(num_positions, -1)
        state = num_positions + np.flatnonzero(backpointers[num_positions:] >= 0)
        while len(state):
            path[backpointers[state]] = last_piece[state]
            state = backpointers[state][~is_cut[backpointers[state]]]
        return path

    def encode(self, inputs: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated piece ids of all inputs and the number of ids per input."""
        lengths = np.fromiter(map(len, inputs), int, len(inputs)) + 1
        symbols = np.frombuffer(
            "\0".join([*inputs, ""]).encode("utf-32-le"), np.int32
        ).copy()
        symbols[offsets(lengths)[1:] - 1] = SEPARATOR
        path = self.shortest_path(self.compose(symbols), len(symbols))
        unknown = symbols[path == self.fallback]
        id_counts = (path >= 0).astype(int)
        id_counts[path == self.fallback] = 1 + np.searchsorted(
            [0x80, 0x800, 0x10000], unknown, "right"
        )
        ids = np.repeat(path, id_counts).astype(np.int32)
        ids[ids == self.fallback] = self.byte_ids[
            np.frombuffer(unknown.tobytes().decode("utf-32-le").encode(), "u1")
        ]
        return ids, np.add.reduceat(id_counts, offsets(lengths)[:-1])
