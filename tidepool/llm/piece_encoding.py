"""SentencePiece encoding and decoding of text columns.

The pieces found in a word are the edges of a lattice, which is folded into the word's
segmentation: in the order of merging, or along the best path for unigram models. Words
repeat, so each task keeps the ids of the words it has met. Documents stay where they are.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.llm.pieces import SPACE, PieceModel, load_pieces
from tidepool.llm.token_counts import WORD

KEPT_WORDS = 400_000


def _piece_ids(texts: Column, model: PieceModel, split: Callable[[str], list[str]]) -> Column:
    known: dict[str, bytes] = {}

    def encode(texts: pd.Series) -> pd.Series:
        words = [split(t) for t in texts]
        if len(known) > KEPT_WORDS:
            known.clear()
        new = list(set(chain.from_iterable(words)).difference(known))
        known.update(zip(new, model.encoded_words(new), strict=True))
        return pd.Series([np.frombuffer(b"".join(map(known.__getitem__, w)), np.int32) for w in words], dtype=object)

    return F.pandas_udf(encode, "array<int>")(texts)


def encode_words(words: DataFrame, model: PieceModel) -> DataFrame:
    """``words`` with ``ids``, the piece ids of each row's ``word`` (spaces written as ``▁``)."""
    return words.withColumn("ids", _piece_ids(F.col("word"), model, lambda word: [word] if word else []))


def encode_documents(documents: DataFrame, model_file: str) -> DataFrame:
    """``doc_id``, ``text`` and the piece ``ids`` of every row; null and empty texts have none."""
    split = lambda text: WORD.findall(SPACE + text.replace(" ", SPACE)) if text else []
    return documents.select("doc_id", "text", _piece_ids(F.col("text"), load_pieces(model_file), split).alias("ids"))


def decode_pieces(ids: Column, model_file: str) -> Column:
    """The text of an array of piece ids: their bytes in a row, without the leading space."""
    known = load_pieces(model_file).bytes_of()
    table = F.from_json(F.lit(json.dumps([known.get(i, b"").hex() for i in range(max(known) + 1)])), "array<string>")
    text = F.decode(F.unhex(F.array_join(F.transform(ids, lambda i: F.get(table, i)), "")), "UTF-8")
    return F.substr(text, F.lit(2))
