"""Packing of documents into training sequences, each filled with lexically related ones.

Documents are sorted over all tasks by their rarest shared tokens, so that related ones of the
whole corpus stand side by side, and cut into shards of about a thousand. Each shard has a BM25
inverted index of token ids; a seed document's best unused neighbours fill the rest of its
sequence.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidepool.llm.columns import bound
from tidepool.session import stored

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The marker that the vocabulary holds besides its ranks, and its id.
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
SHARD_DOCUMENTS = 1024
K1, B = 1.2, 0.75
# Tokens that place a document in the order, and bits for the rank of each.
KEY_TOKENS, RANK_BITS = 3, 21
PIECES = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


@lru_cache(maxsize=2)
def _encoding(ranks_file: str) -> tiktoken.Encoding:
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(ranks_file), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS)


def token_ids(text: Column, ranks_file: str, end_id: int) -> Column:
    """A struct of a text's token ``ids``, closed by ``end_id``, and its ``distinct`` ones in order.

    Both are little-endian unsigned 32-bit integers. A null text is an empty one, and the text of
    a special token becomes that token.
    """

    def encode(texts: pd.Series) -> pd.DataFrame:
        encode_text = _encoding(ranks_file).encode_to_numpy
        all_ids = [np.append(encode_text(t or "", allowed_special="all"), np.uint32(end_id)) for t in texts]
        return pd.DataFrame({"ids": [i.tobytes() for i in all_ids], "distinct": [np.unique(i).tobytes() for i in all_ids]}, dtype=object)

    return F.pandas_udf(encode, "ids binary, distinct binary")(text)


class LexicalIndex:
    """BM25 over the token ids of one shard's documents."""

    def __init__(self, documents: list[np.ndarray]):
        n = len(documents)
        counted = [np.unique(d, return_counts=True) for d in documents]
        owner = np.repeat(np.arange(n), [len(t) for t, _ in counted])
        tokens, term = np.unique(np.concatenate([t for t, _ in counted]), return_inverse=True)
        frequency = np.concatenate([c for _, c in counted])
        lengths = np.array([len(d) for d in documents])
        found = np.bincount(term, minlength=len(tokens))
        rarity = np.log((n - found + 0.5) / (found + 0.5))
        weight = rarity[term] * frequency * (K1 + 1) / (frequency + K1 * (1 - B + B * lengths[owner] / lengths.mean()))
        # A term found in more than half of the documents has no positive weight.
        kept = np.flatnonzero(rarity[term] > 0)
        self.terms = np.split(term[kept], np.searchsorted(owner[kept], np.arange(1, n)))
        kept = kept[np.argsort(term[kept], kind="stable")]
        self.owner, self.weight = owner[kept], weight[kept]
        self.first = np.searchsorted(term[kept], np.arange(len(tokens) + 1))
        self.size = n

    def scores(self, document: int) -> np.ndarray:
        """The score of every document for the terms of one."""
        terms = self.terms[document]
        first, sizes = self.first[terms], self.first[terms + 1] - self.first[terms]
        ends = np.cumsum(sizes)
        if not len(ends):
            return np.zeros(self.size)
        places = np.arange(ends[-1]) + np.repeat(first - ends + sizes, sizes)
        return np.bincount(self.owner[places], self.weight[places], self.size)


def _frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    total = np.zeros(0, np.int64)
    for batch in batches:
        found = np.bincount(np.frombuffer(b"".join(batch["distinct"]), "<u4"), minlength=len(total))
        found[: len(total)] += total
        total = found
    token = total.nonzero()[0]
    yield pd.DataFrame({"token": token, "n": total[token]})


def token_ranks(tokens: DataFrame) -> np.ndarray:
    """The place of each token id by the number of documents that hold it, rarest first.

    Tokens of a single document relate it to no other and come last. The result is as long as the
    vocabulary.
    """
    counted = tokens.select("distinct").mapInPandas(_frequencies, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).toPandas()
    ranks = np.full(int(counted["token"].max()) + 1 if len(counted) else 0, 2**RANK_BITS - 1)
    shared = counted[counted["n"] > 1].sort_values(["n", "token"])
    ranks[shared["token"]] = np.arange(len(shared))
    return ranks


def _place(distinct: Column, ranks: np.ndarray) -> Column:
    """One number from the ranks of a document's rarest tokens: related documents are close."""

    def place(distinct: pd.Series) -> pd.Series:
        rank = ranks[np.frombuffer(b"".join(distinct), "<u4")]
        sizes = distinct.map(len).to_numpy(np.int64) // 4
        first = np.cumsum(sizes) - sizes
        number = np.zeros(len(distinct), np.int64)
        for _ in range(KEY_TOKENS if len(distinct) else 0):
            least = np.minimum.reduceat(rank, first)
            rank[rank == np.repeat(least, sizes)] = 2**RANK_BITS - 1
            number = number << RANK_BITS | least
        return pd.Series(number)

    return F.pandas_udf(place, "long")(distinct)


def _packed(ids: list[np.ndarray], length: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Fills sequences; gives document, start in it, size, sequence and offset of every piece."""
    start, sizes = np.zeros(len(ids), np.int64), np.array([len(x) for x in ids])
    index = LexicalIndex(ids)
    unused = start < sizes
    seed = sequence = 0
    while unused.any():
        if not unused[seed]:
            seed = int(np.argmax(unused))
        scores = np.where(unused, index.scores(seed), -1.0)
        scores[seed] = np.inf
        offset = 0
        while offset < length:
            d = int(scores.argmax())
            if scores[d] < 0:
                break
            scores[d] = -1
            size = min(length - offset, sizes[d] - start[d])
            yield d, start[d], size, sequence, offset
            offset += size
            start[d] += size
            unused[d] = start[d] < sizes[d]
            seed = d
        sequence += 1


def _packing(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Packs each thousand documents of a partition, as they come, and holds no more of them."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = TaskContext.get().partitionId() << 32

        def shard(rows: pa.Table) -> pa.RecordBatch:
            nonlocal sequences
            ids = [np.frombuffer(x, "<u4") for x in rows["ids"].to_pylist()]
            owner, start, size, sequence, offset = (np.array(x, np.int64) for x in zip(*_packed(ids, length), strict=True))
            own = rows.drop_columns("ids").take(pa.array(owner))
            # Odd numbers; the even ones are for whole windows of long documents.
            numbers = 2 * (sequences + sequence) + 1
            sequences += int(sequence.max()) + 1
            return pa.table({
                "doc_id": own["doc_id"], "start": pa.array(own["start"].to_numpy() + start), "length": pa.array(size),
                "ids": pa.array([ids[d][a : a + n].tobytes() for d, a, n in zip(owner, start, size, strict=True)], pa.binary()),
                "doc_tokens": own["doc_tokens"], "sequence_id": pa.array(numbers), "offset": pa.array(offset),
            }).combine_chunks().to_batches()[0]

        waiting = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            waiting = rows if waiting is None else pa.concat_tables([waiting, rows])
            while len(waiting) >= SHARD_DOCUMENTS:
                yield shard(waiting[:SHARD_DOCUMENTS])
                waiting = waiting[SHARD_DOCUMENTS:]
        if waiting is not None and len(waiting):
            yield shard(waiting)

    return pack


def pack_documents(documents: DataFrame, ranks_file: str, length: int = 1024, end_id: int = 0) -> DataFrame:
    """Sequences of at most ``length`` token ids that hold every id of every document once.

    One row per piece: ``doc_id``, ``start`` (the document's ids before it), ``length``,
    ``ids`` (unsigned 32-bit, little-endian), ``doc_tokens``, ``sequence_id`` and ``offset``
    in the sequence. Whole windows of long documents become sequences of their own; what is
    left of each document joins its lexical neighbours and is cut where a sequence is full.
    So only the last sequence of a shard can be short. A null text is an empty one, and rows
    without a ``doc_id`` or with a repeated one are documents like any others.
    """
    tokens = documents.select("doc_id", F.monotonically_increasing_id().alias("row"), token_ids(F.col("text"), ranks_file, end_id).alias("t"))
    tokens = stored(tokens.select("doc_id", "row", "t.*"), "token-ids")
    ranks = token_ranks(tokens)
    schema = StructType([tokens.schema["doc_id"], *StructType.fromDDL(PIECES)])

    size = (F.octet_length("ids") / 4).cast("long")
    windows, width = F.floor(size / length), 4 * length
    numbers = F.when(windows > 0, F.sequence(F.lit(0), windows - 1)).otherwise(F.array().cast("array<long>"))
    whole = bound(F.col("ids"), lambda ids: F.transform(numbers, lambda i: F.struct(
        (i * length).alias("start"), F.substr(ids, (i * width + 1).cast("int"), F.lit(width)).alias("ids"))))
    whole = tokens.select("doc_id", size.alias("doc_tokens"), F.inline(whole)).select(
        "doc_id", "start", F.lit(length).cast("long").alias("length"), "ids", "doc_tokens",
        (2 * F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))

    rest = tokens.where(size % length > 0).select(
        "doc_id", (windows * length).alias("start"), size.alias("doc_tokens"), "row",
        F.substr("ids", (windows * width + 1).cast("int"), F.lit(width)).alias("ids"), _place(F.col("distinct"), ranks).alias("place"))
    # Rows settle ties, so that a large group of copies spreads over many tasks.
    ordered = rest.repartitionByRange("place", "row").sortWithinPartitions("place", "row")
    return ordered.drop("place", "row").mapInArrow(_packing(length), schema).unionByName(whole)
