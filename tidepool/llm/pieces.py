"""The vocabulary of a SentencePiece model file."""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property, lru_cache

import numpy as np
import pandas as pd
from sentencepiece import sentencepiece_model_pb2

SPACE = "▁"
BULK_SIZE = 62
NORMAL, BYTE, UNIGRAM = 1, 6, 1


@dataclass
class PieceModel:
    """Pieces with their ids and scores; ``unigram`` tells how scores are meant.

    A unigram model takes the segmentation with the largest sum of scores. A merge (BPE) model
    joins neighbouring pieces in the order of their scores. Characters outside the vocabulary
    become the ids of their UTF-8 bytes.
    """

    ids: dict[str, int]
    scores: dict[str, float]
    unigram: bool = False
    byte_ids: list[int] = field(default_factory=lambda: list(range(3, 259)))

    @cached_property
    def longest(self) -> int:
        return max(map(len, self.ids))

    @cached_property
    def endings(self) -> dict[str, bool]:
        """Every ending of a piece, and whether it is a piece itself."""
        endings = {piece[i:]: False for piece in self.ids for i in range(len(piece))}
        return endings | dict.fromkeys(self.ids, True)

    @cached_property
    def unknown_score(self) -> float:
        return min(self.scores.values()) - 10

    def bytes_of(self) -> dict[int, bytes]:
        """The bytes that each id stands for, with spaces written as such."""
        single = {number: bytes([b]) for b, number in enumerate(self.byte_ids)}
        return single | {number: piece.replace(SPACE, " ").encode() for piece, number in self.ids.items()}

    @cached_property
    def ranks(self) -> dict[str, int]:
        """Every beginning of a piece, with the piece's place by score, or -1 if it is none itself."""
        ranks = {piece[:i]: -1 for piece in self.ids for i in range(1, len(piece))}
        return ranks | {piece: i for i, piece in enumerate(sorted(self.ids, key=lambda p: (-self.scores[p], self.ids[p])))}

    def edges(self, text: str) -> list[tuple[int, int, int]]:
        """The lattice of a text: rank, start and end of all pieces of two or more characters in it."""
        found, rank_of, size = [], self.ranks.get, len(text)
        for start in range(size - 1):
            for end in range(start + 2, size + 1):
                rank = rank_of(text[start:end])
                if rank is None:
                    break
                if rank >= 0:
                    found.append((rank, start, end))
        return found

    def merged(self, text: str) -> list[int]:
        """End positions of the pieces that merging in score order leaves of a text."""
        cuts = bytearray(b"\1") * (len(text) + 1)
        for _, start, end in sorted(self.edges(text)):
            if cuts[start] and cuts[end]:
                cuts[start + 1 : end] = bytes(end - start - 1)
        return [i for i in range(1, len(cuts)) if cuts[i]]

    def best_path(self, text: str) -> list[int]:
        """End positions of the pieces on the way through the lattice with the largest sum of scores."""
        into: list[list[int]] = [[] for _ in range(len(text) + 1)]
        for _, start, end in self.edges(text):
            into[end].append(start)
        ways = [(0.0, 0)]
        for end in range(1, len(text) + 1):
            single = ways[end - 1][0] + self.scores.get(text[end - 1], self.unknown_score), end - 1
            ways.append(max([*((ways[start][0] + self.scores[text[start:end]], start) for start in into[end]), single]))
        ends, end = [], len(text)
        while end:
            ends.append(end)
            end = ways[end][1]
        return ends[::-1]

    def encoded(self, text: str) -> list[int]:
        """The piece ids of a text that has ``▁`` for its spaces."""
        ids, start = [], 0
        for end in self.best_path(text) if self.unigram else self.merged(text):
            piece = text[start:end]
            known = self.ids.get(piece)
            ids += [self.byte_ids[b] for b in piece.encode()] if known is None else [known]
            start = end
        return ids

    @cached_property
    def steps(self) -> tuple[pd.Index, np.ndarray, np.ndarray]:
        """How beginnings of pieces grow, the rank of each beginning, and the id of each rank.

        The entry for a beginning without its last character, and that character, is at its own place.
        """
        number = {beginning: i for i, beginning in enumerate(self.ranks)} | {"": len(self.ranks)}
        grown = pd.Index([number[b[:-1]] << 21 | ord(b[-1]) for b in self.ranks])
        return grown, np.array(list(self.ranks.values())), np.array([self.ids[p] for p in sorted(self.ids, key=self.ranks.get)], np.int32)

    def encoded_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word as 32-bit numbers in a row; common words of a merge model are encoded all at once."""
        usual = [w for w in words if 0 < len(w) <= BULK_SIZE] if not self.unigram else []
        found = dict(zip(usual, self._merged_words(usual), strict=True)) if usual else {}
        return [found.get(w) or np.array(self.encoded(w), np.int32).tobytes() for w in words]

    def _merged_words(self, words: list[str]) -> list[bytes]:
        """As :meth:`encoded_words`; words with unknown characters of several bytes are left empty.

        The cuts of a word are the bits of one number. All words take their best edge in one
        step, their second best in the next, and so on.
        """
        chars = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
        sizes = np.fromiter(map(len, words), int, len(words))
        ends = np.cumsum(sizes)
        first, owner = ends - sizes, np.repeat(np.arange(len(words)), sizes)
        grown, rank_of, id_of = self.steps

        at, begun, edges = np.arange(len(chars)), np.full(len(chars), len(grown)), []
        ids = np.where(chars < 128, np.array(self.byte_ids, np.int32)[np.minimum(chars, 127)], np.int32(-1))
        for size in range(1, self.longest + 1):
            begun = grown.get_indexer(begun << 21 | chars[at + size - 1])
            at, begun = at[begun >= 0], begun[begun >= 0]
            rank = rank_of[begun]
            whole = rank >= 0
            if size == 1:
                ids[at[whole]] = id_of[rank[whole]]
            else:
                of = owner[at[whole]]
                edges.append(of << 38 | rank[whole] << 14 | at[whole] - first[of] << 7 | size)
            inside = at + size < ends[owner[at]]
            at, begun = at[inside], begun[inside]

        edge = np.sort(np.concatenate([np.zeros(0, int), *edges]))
        of, start, size = edge >> 38, edge >> 7 & 127, edge & 127
        one = np.uint64(1)
        low, high = start.astype(np.uint64), (start + size).astype(np.uint64)
        span = (one << high + one) - (one << low)
        both = one << low | one << high
        cuts = np.full(len(words), ~np.uint64(0))
        count = np.bincount(of, minlength=len(words))
        begin, most = np.cumsum(count) - count, np.argsort(-count, kind="stable")
        for step, n in enumerate(np.searchsorted(-count[most], -np.arange(count.max(initial=0)))):
            word = most[:n]
            e = begin[word] + step
            now, ends_of = cuts[word], both[e]
            cuts[word] = np.where(now & ends_of == ends_of, now & ~(span[e] ^ ends_of), now)
        chosen = cuts[of] & span == both
        ids[first[of[chosen]] + start[chosen]] = id_of[edge[chosen] >> 14 & 0xFFFFFF]

        cut = (cuts[owner] >> (np.arange(len(chars)) - first[owner]).astype(np.uint64) & one).astype(bool)
        unknown = np.bincount(owner[cut & (ids < 0)], minlength=len(words)) > 0
        stops = 4 * np.cumsum(np.bincount(owner[cut], minlength=len(words)))
        row = ids[cut].tobytes()
        return [b"" if odd else row[a:b] for a, b, odd in zip([0, *stops.tolist()], stops.tolist(), unknown.tolist())]


@lru_cache(maxsize=2)
def load_pieces(model_file: str) -> PieceModel:
    """Read a model that doesn't change its input but for writing spaces as ``▁``."""
    model = sentencepiece_model_pb2.ModelProto()
    with open(model_file, "rb") as data:
        model.ParseFromString(data.read())
    rules = model.normalizer_spec
    if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix:
        raise ValueError("only models with the identity normalizer and a leading space are supported")
    usual = {p.piece: i for i, p in enumerate(model.pieces) if p.type == NORMAL or p.type == 4}
    return PieceModel(
        usual, {piece: model.pieces[i].score for piece, i in usual.items()}, model.trainer_spec.model_type == UNIGRAM,
        [i for i, p in enumerate(model.pieces) if p.type == BYTE],
    )
