"""SentencePiece encoding with weighted finite-state transducers over the tropical semiring.

The normaliser maps characters to characters. The piece transducer is a trie whose final states
emit a piece id and return to the root; a fallback arc encodes any other character as byte pieces.
Composing a text with both produces a lattice whose shortest path is the encoding.

In a unigram model, an arc's weight is its piece's negated score. A BPE model has merge ranks
instead and does not minimise their sum. However, a piece sequence is the BPE encoding if and only
if every adjacent pair is stable, meaning that it encodes to the same two pieces (Berglund and van
der Merwe, 2023). A BPE arc therefore has weight zero if it forms a stable pair with the previous
piece, and infinite weight otherwise.
"""

import re
import struct
from collections.abc import Callable
from itertools import pairwise
from math import inf

from examlake.llm.piece_model import BYTE, NORMAL, SPACE_SYMBOL, PieceModel

# Cached paths and weights are cleared after this many characters have been composed, to bound
# memory usage.
MAX_CACHED_CHARS = 5_000_000

# Added to the maximum piece weight to get the fallback arc weight in a unigram model.
FALLBACK_PENALTY = 10.0

_AT_START, _IN_TEXT, _AFTER_SPACE = range(3)

# Label of the epsilon arc that leaves a final state of the trie without consuming a character.
_EMIT = ""


def _compile_normaliser(
    model: PieceModel,
) -> list[tuple[tuple[str, int], tuple[str, int]]]:
    """Build the transition table: per state, (output, next state) for a space and a non-space.

    Non-space characters are copied through after their arc's output.
    """
    prefix = SPACE_SYMBOL if model.adds_prefix else ""
    if model.squeezes_spaces:
        on_space = [("", _AT_START), ("", _AFTER_SPACE), ("", _AFTER_SPACE)]
    else:
        on_space = [
            (prefix + SPACE_SYMBOL, _IN_TEXT),
            (SPACE_SYMBOL, _IN_TEXT),
            ("", _IN_TEXT),
        ]
    return list(
        zip(on_space, [(prefix, _IN_TEXT), ("", _IN_TEXT), (SPACE_SYMBOL, _IN_TEXT)])
    )


def _compile_segment_pattern(pieces: list[str]) -> re.Pattern:
    """Compile a regex that splits text at boundaries no piece can span, where all paths converge.

    Characters that occur together in a piece form a class. A segment is zero or more spaces,
    followed by a run of characters from one class or by a single unclassified character.
    """
    char_sets = {
        frozenset(piece.lstrip(SPACE_SYMBOL)) for piece in pieces if len(piece) > 1
    }
    if any(SPACE_SYMBOL in char_set for char_set in char_sets):
        return re.compile(".+", re.DOTALL)
    classes: dict[str, frozenset[str]] = {}
    for char_set in char_sets:
        if char_set and not char_set <= classes.get(min(char_set), frozenset()):
            merged = char_set.union(
                *(classes.get(character, ()) for character in char_set)
            )
            classes.update(dict.fromkeys(merged, merged))
    sorted_classes = sorted(
        set(classes.values()), key=lambda members: (-len(members), min(members))
    )
    alternatives = "".join(
        f"[{re.escape(''.join(sorted(members)))}]+|" for members in sorted_classes
    )
    return re.compile(f"[ {SPACE_SYMBOL}]*(?:{alternatives}.)", re.DOTALL)


class _BpeMerges(dict):
    """Lazy cache of each piece's BPE merge steps, as a list of (first part, last part, rank).

    The rank is that of the next merge, or infinity at the last step. The list is empty if BPE
    never merges the piece's characters into that piece.
    """

    def __init__(self, ranks: dict[str, float]) -> None:
        super().__init__()
        self.ranks = ranks

    def __missing__(self, piece: str) -> list[tuple[str, str, float]]:
        parts, steps, rank = list(piece), [], 0.0
        while rank < inf:
            ranks = [
                self.ranks.get(left + right, inf) for left, right in pairwise(parts)
            ]
            steps.append((parts[0], parts[-1], rank := min(ranks, default=inf)))
            if rank < inf:
                index = ranks.index(rank)
                parts[index] += parts.pop(index + 1)
        return self.setdefault(piece, steps if len(parts) == 1 else [])

    def is_stable(self, prev_piece: str, piece: str) -> bool:
        """Return whether two adjacent pieces fully merge before any merge crosses their boundary."""
        steps = self[piece]
        if not steps or not prev_piece:
            return bool(steps)
        prev_steps, left, right = self[prev_piece], 0, 0
        while True:
            (_, last, left_rank), (first, _, right_rank) = (
                prev_steps[left],
                steps[right],
            )
            boundary_rank = self.ranks.get(last + first, inf)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if right_rank < left_rank:
                right += 1
            elif left_rank < inf:
                left += 1
            else:
                return True


class _Arc(dict):
    """An arc that emits ``ids`` and lazily caches its weight, keyed by the previous piece."""

    __slots__ = ("piece", "ids", "_weigh")

    def __init__(
        self, piece: str, ids: bytes, weight_fn: Callable[[str, str], float]
    ) -> None:
        self.piece = piece
        self.ids = ids
        self._weigh = weight_fn

    def __missing__(self, prev_piece: str) -> float:
        weight = self[prev_piece] = self._weigh(prev_piece, self.piece)
        return weight


class Encoder(dict):
    """Encodes text with the compiled transducers, caching the piece ids of non-initial segments.

    Ids are represented as packed little-endian 32-bit integers.
    """

    def __init__(self, model: PieceModel) -> None:
        super().__init__()
        self._normaliser = _compile_normaliser(model)
        self._root: dict = {}
        self._arcs: list[_Arc] = []
        self._ranks: dict[str, float] = {}
        self._byte_ids: dict[int, bytes] = {}
        self._merges = _BpeMerges(self._ranks)
        self._weigh = self._bpe_weight if model.is_bpe else self._unigram_weight
        for piece_id, (piece, score, kind) in enumerate(
            zip(model.pieces, model.scores, model.kinds)
        ):
            if kind == BYTE:
                self._byte_ids[int(piece[1:-1], 16)] = struct.pack("<i", piece_id)
            elif kind == NORMAL:
                self._add_arc(piece, struct.pack("<i", piece_id))
                self._ranks[piece] = -score
        self._fallback_weight = (
            max(self._ranks.values(), default=0.0) + FALLBACK_PENALTY
        )
        self._segments = _compile_segment_pattern(list(self._ranks))
        self._opening = _Arc("", b"", self._weigh)
        self._composed_chars = 0

    def encode(self, text: str) -> bytes:
        """Return the packed piece ids on the shortest path through the full text."""
        if self._composed_chars > MAX_CACHED_CHARS:
            self._composed_chars = 0
            for cache in (self, *self._arcs):
                cache.clear()
        segments = iter(self._segments.findall(text))
        first_segment_ids = self._shortest_path(
            self._normalise(next(segments, ""), _AT_START)
        )
        return first_segment_ids + b"".join(map(self.__getitem__, segments))

    def __missing__(self, segment: str) -> bytes:
        return self.setdefault(
            segment, self._shortest_path(self._normalise(segment, _IN_TEXT))
        )

    def _normalise(self, segment: str, state: int) -> str:
        output = []
        for index, word in enumerate(segment.split(" ")):
            if index:
                emitted, state = self._normaliser[state][0]
                output.append(emitted)
            if word:
                emitted, state = self._normaliser[state][1]
                output.append(emitted + word)
        return "".join(output)

    def _shortest_path(self, text: str) -> bytes:
        """Compose normalised text with the piece trie, relaxing each arc as it is generated.

        The lattice has one state per position. This is also sufficient for BPE, where only one
        finite-weight path, and therefore only one last piece, reaches a position. A character's
        fallback arc is added the first time the character is seen.
        """
        self._composed_chars += len(text)
        root, end = self._root, len(text)
        distance = [0.0] + [inf] * end
        best_arc = [self._opening] * (end + 1)
        for start, character in enumerate(text):
            if _EMIT not in root.get(character, ()):
                self._add_arc(
                    character, b"".join(map(self._byte_ids.get, character.encode()))
                )
            state = root
            position = start
            start_distance = distance[start]
            prev_piece = best_arc[start].piece
            while position < end and (state := state.get(text[position])):
                position += 1
                if (
                    start_distance < distance[position]
                    and (arc := state.get(_EMIT)) is not None
                ):
                    if (total := start_distance + arc[prev_piece]) < distance[position]:
                        distance[position], best_arc[position] = total, arc
        path = []
        while end:
            path.append(best_arc[end].ids)
            end -= len(best_arc[end].piece)
        return b"".join(reversed(path))

    def _add_arc(self, piece: str, ids: bytes) -> None:
        state = self._root
        for character in piece:
            state = state.setdefault(character, {})
        state[_EMIT] = _Arc(piece, ids, self._weigh)
        self._arcs.append(state[_EMIT])

    def _unigram_weight(self, _: str, piece: str) -> float:
        return self._ranks.get(piece, self._fallback_weight)

    def _bpe_weight(self, prev_piece: str, piece: str) -> float:
        return 0.0 if self._merges.is_stable(prev_piece, piece) else inf
