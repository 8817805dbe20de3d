"""Exact token counts of texts by dynamic programming over shared word prefixes.

The distinct words of a batch, in sorted order, are a walk through their trie. The forward
state of a prefix (its score, its number of tokens and its last piece) is computed once and
stays on a stack while words that share the prefix follow; a word's count is its last state.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from os.path import commonprefix

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from tidepool.llm.pieces import SPACE, PieceModel, load_pieces

WORD = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
KEPT_PAIRS = 500_000


class WordCounter:
    """Counts tokens per word for one model."""

    def __init__(self, model: PieceModel):
        self.model = model
        self.apart: dict[tuple[str, str], bool] = {}

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether merging leaves two neighbouring pieces as they are.

        A list of pieces is what merging makes of their text exactly if this holds for all
        neighbours, which is why one last piece per prefix is all that must be known.
        """
        known = self.apart.get((left, right))
        if known is None:
            if len(self.apart) >= KEPT_PAIRS:
                self.apart.clear()
            ends = [len(left), len(left) + len(right)]
            known = self.apart[left, right] = self.model.merged(left + right) == ends
        return known

    def _next(self, word: str, end: int, states: list[tuple[float, int, int]]) -> tuple[float, int, int]:
        """The state of ``word[:end]`` from those of all shorter prefixes."""
        endings, scores, apart, unigram = self.model.endings, self.model.scores, self.apart, self.model.unigram
        best = None
        for start in range(end - 1, -1, -1):
            piece = word[start:end]
            usable = endings.get(piece)
            if usable is None:
                break
            if usable:
                before, count, last = states[start]
                if unigram:
                    score = before + scores[piece]
                    if best is None or score > best[0]:
                        best = score, count + 1, end - start
                elif not start or (apart.get((left := word[start - last : start], piece)) or self._stay_apart(left, piece)):
                    best = 0.0, count + 1, end - start
                    if start:
                        break
        if best is None:
            before, count, _ = states[end - 1]
            return before + self.model.unknown_score, count + len(word[end - 1].encode("utf-8", "replace")), 1
        return best

    def counts(self, distinct: Iterable[str]) -> dict[str, int]:
        found, before = {}, ""
        states = [(0.0, 0, 0)]
        for word in sorted(distinct):
            shared = len(commonprefix((before, word)))
            del states[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                states.append(self._next(word, end, states))
            found[word] = states[-1][1]
            before = word
        return found


def token_count(text: Column, model_file: str) -> Column:
    """Number of tokens that the model makes of each whole text; null and empty texts have none."""

    def count(texts: pd.Series) -> pd.Series:
        counter = _counter(model_file)
        split = [WORD.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        counts = counter.counts(set().union(*split))
        return pd.Series([sum(map(counts.__getitem__, w)) for w in split], dtype="int64")

    return F.pandas_udf(count, "long")(text)


_counters: dict[str, WordCounter] = {}


def _counter(model_file: str) -> WordCounter:
    if model_file not in _counters:
        _counters[model_file] = WordCounter(load_pieces(model_file))
    return _counters[model_file]
