"""A weighted finite-state transducer from text to SentencePiece ids.

The machine has three parts. The normaliser writes each space as the mark that pieces
use and puts one in front of a text. The piece arcs read the characters of a piece and
write its id; the state behind an arc is its piece, and the next arc is there only if the
vocabulary's merge order would leave the boundary between the two pieces. Characters
that no piece spells take the byte arcs, one id per UTF-8 byte, at a higher weight. Composed
with an input, the machine is a lattice over the input's positions, and the encoding is
its shortest path in the tropical semiring (weights add along a path, the least total
wins). The boundary condition makes that path the same as merging pieces by score.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import sentencepiece

MARK = "▁"
# Parts of texts, and pairs of pieces, that a machine remembers at most before it forgets some.
_MOST_CACHED = 200_000
_MOST_KEPT = 300_000
_NEVER = float("-inf")


class PieceTransducer:
    """Compiled from (id, piece, score, byte value or None) of every usable piece."""

    def __init__(self, pieces: Iterable[tuple[int, str, float, int | None]]):
        self.ids: dict[str, int] = {}
        self.scores: dict[str, float] = {}
        self.byte_ids: dict[int, int] = {}
        self.output: dict[int, bytes] = {}
        for number, piece, score, byte in pieces:
            if byte is None:
                if re.search(f"[^{MARK}]{MARK}", piece):
                    raise ValueError(f"piece {piece!r} goes on after a space, which is not supported")
                self.ids[piece], self.scores[piece] = number, score
                self.output[number] = piece.replace(MARK, " ").encode()
            else:
                self.byte_ids[byte] = number
                self.output[number] = bytes([byte])
        if len(self.byte_ids) != 256:
            raise ValueError("the vocabulary has no byte pieces to fall back on")
        self.arcs: dict = {}
        for piece in self.ids:
            if self.merged(piece) == [piece]:
                state = self.arcs
                for character in piece:
                    state = state.setdefault(character, {})
                state[""] = piece
        known = set("".join(self.ids))
        alone = "".join(re.escape(c) for c in "\t\n\r" if c not in known)
        # No piece crosses these cuts, so each part is encoded once and remembered.
        self.parts = re.compile(f" +[^ {alone}]*|[^ {alone}]+" + (f"|[{alone}]" if alone else ""))
        self.kept: dict[tuple[str, str], bool] = {}
        # Parts met since the last turn, and those met in the turn before.
        self.cache: dict[str, tuple[int, ...]] = {}
        self.older: dict[str, tuple[int, ...]] = {}

    def merged(self, text: str) -> list[str]:
        """Merge the characters of a short text, highest score first, leftmost on ties."""
        now, score = list(text), self.scores.get
        rank = [score(a + b, _NEVER) for a, b in zip(now, now[1:])]
        while rank:
            best = max(rank)
            if best == _NEVER:
                break
            k = rank.index(best)
            now[k : k + 2] = [now[k] + now[k + 1]]
            del rank[k]
            if k:
                rank[k - 1] = score(now[k - 1] + now[k], _NEVER)
            if k < len(rank):
                rank[k] = score(now[k] + now[k + 1], _NEVER)
        return now

    def boundary(self, left: str, right: str) -> bool:
        """Whether merging leaves the two pieces apart and whole."""
        pair = (left, right)
        found = self.kept.get(pair)
        if found is None:
            found = self.kept[pair] = left + right not in self.ids and self.merged(left + right) == [left, right]
        return found

    def shortest_path(self, text: str) -> tuple[int, ...]:
        """Ids along the shortest path for a text whose spaces are already marks.

        Merging a text's start has one result, so at most one piece arc into a position
        respects all boundaries, and the position alone can stand for the state. All other
        paths weigh infinitely much, so the first one to reach the end is the shortest.
        The lattice is only built along the way: longest arcs first, which weigh least for
        the text they cover, and back to the next shorter one where no arc goes on.
        """
        size, ids = len(text), self.ids
        path, ends = [""], [0]
        waiting = [self._arcs_from(text, 0)]
        seen = {0}
        while ends[-1] < size:
            last = path[-1]
            while waiting[-1]:
                piece = waiting[-1].pop()
                end = ends[-1] + len(piece)
                if end not in seen and (last not in ids or piece not in ids or self.boundary(last, piece)):
                    seen.add(end)
                    path.append(piece)
                    ends.append(end)
                    waiting.append(self._arcs_from(text, end))
                    break
            else:
                path.pop(), ends.pop(), waiting.pop()
        found: list[int] = []
        for piece in path[1:]:
            if piece in ids:
                found.append(ids[piece])
            else:
                found.extend(self.byte_ids[b] for b in piece.encode())
        return tuple(found)

    def _arcs_from(self, text: str, begin: int) -> list[str]:
        """What the arcs out of a position read, the longest piece last."""
        found = [] if text[begin : begin + 1] in self.ids else [text[begin : begin + 1]]
        state = self.arcs
        for at in range(begin, len(text)):
            state = state.get(text[at])
            if state is None:
                break
            if "" in state:
                found.append(state[""])
        return found

    def encode(self, text: str) -> list[int]:
        """Piece ids of a whole text; none for an empty one."""
        if not text:
            return []
        if len(self.kept) > _MOST_KEPT:
            self.kept.clear()
        found: list[int] = []
        for part in self.parts.findall(" " + text.replace(MARK, " ")):
            ids = self.cache.get(part)
            if ids is None:
                if len(self.cache) >= _MOST_CACHED:
                    self.cache, self.older = {}, self.cache
                ids = self.older.get(part) or self.shortest_path(part.replace(" ", MARK))
                self.cache[part] = ids
            found.extend(ids)
        return found

    def decode(self, ids: Iterable[int]) -> str:
        """The text of piece ids, without the space put in front."""
        return b"".join(map(self.output.__getitem__, ids)).decode("utf-8", "replace")[1:]


def compile_transducer(model_file: str) -> PieceTransducer:
    """Read the vocabulary of a merge-based SentencePiece model that keeps characters as they are."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    if model.normalize("Ａ  ﬁ ") != f"{MARK}Ａ{MARK}{MARK}ﬁ{MARK}":
        raise ValueError("the model's normaliser alters characters, which is not supported")
    return PieceTransducer(
        (k, model.id_to_piece(k), model.get_score(k), int(model.id_to_piece(k)[3:5], 16) if model.is_byte(k) else None)
        for k in range(model.get_piece_size())
        if not (model.is_control(k) or model.is_unknown(k) or model.is_unused(k))
    )
