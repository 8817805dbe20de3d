"""Documents that share most of their word n-grams: a Jaccard similarity join.

Texts with equal n-gram sets form one class. MinHash signatures of the classes are cut into
bands; classes that agree on a band meet in its bucket, where their full n-gram sets are
compared. The number of bands follows from the recall wanted at the threshold.
"""

from __future__ import annotations

import math
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.groups import connected_groups
from tidepool.llm.words import mixed, word_hashes
from tidepool.session import stored

BLOCK_DOCUMENTS = 256
BLOCK_NGRAMS = 1_000_000


def band_count(similarity: float, rows: int, recall: float) -> int:
    """Bands of ``rows`` values needed to find a pair at ``similarity`` with probability ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))


def ngram_hashes(text: str | None, n: int) -> np.ndarray:
    """Sorted distinct hashes of a text's word n-grams; a shorter text is one n-gram, no words are none."""
    values, _, _ = word_hashes(text or "")
    if not len(values):
        return values
    size = max(len(values) - n + 1, 1)
    total = np.zeros(size, np.uint64)
    for i in range(min(n, len(values))):
        total = mixed(total ^ values[i : i + size], i + 1)
    return np.unique(total)


def _digest(ngrams: np.ndarray) -> bytes | None:
    return blake2b(ngrams.tobytes(), digest_size=16).digest() if len(ngrams) else None


def _signer(n: int, bands: int, rows: int):
    seeds = np.random.default_rng(5).integers(1, 2**63, size=bands * rows, dtype=np.uint64) | np.uint64(1)
    places = 2 * np.arange(rows, dtype=np.uint64) + np.uint64(1)

    def sign(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            grams = ngram_hashes(text, n)
            keys = []
            if len(grams):
                parts = [(grams[i : i + 1024, None] * seeds).min(0) for i in range(0, len(grams), 1024)]
                least = np.min(parts, 0).reshape(bands, rows)
                keys = mixed((mixed(least, 3) * places).sum(1), 7).view(np.int64)
            out.append((_digest(grams), len(grams), keys))
        return pd.DataFrame(out, columns=["digest", "n_ngrams", "bands"])

    return F.pandas_udf(sign, "digest binary, n_ngrams long, bands array<long>")


def _verifier(similarity: float):
    """Compares all n-gram sets of one bucket, or of two blocks of a large one."""

    def verify(group: pa.Table) -> pa.Table:
        m = len(group)
        grams = [np.frombuffer(g, np.uint64) for g in group["ngrams"].to_pylist()]
        band, low, high = (group[name][0].as_py() for name in ("band", "low", "high"))
        sizes = np.array([len(g) for g in grams])
        values, column = np.unique(np.concatenate(grams), return_inverse=True)
        order = np.argsort(column, kind="stable")
        owners, column = np.repeat(np.arange(m), sizes)[order], column[order]
        shared = np.zeros((m, m), np.float32)
        for first in range(0, len(values), 4096):
            a, b = np.searchsorted(column, [first, first + 4096])
            part = np.zeros((m, 4096), np.float32)
            part[owners[a:b], column[a:b] - first] = 1
            shared += part @ part.T
        links = shared + 1e-3 >= similarity * (sizes[:, None] + sizes[None, :] - shared)
        np.fill_diagonal(links, False)
        bands = np.array(group["bands"].to_pylist())
        for earlier in range(band):  # pairs that met in an earlier band count there
            links &= bands[:, None, earlier] != bands[None, :, earlier]
        if low != high:
            block = group["block"].to_numpy()
            links &= block[:, None] != block[None, :]
        root = np.arange(m)
        while True:
            least = np.minimum(root, np.where(links, root[None, :], m).min(1))
            if (least == root).all():
                break
            root = least
        linked = np.flatnonzero(links.any(1))
        digests = group["digest"]
        return pa.table({
            "digest": digests.take(linked), "root": digests.take(root[linked]),
            "n_links": (links @ group["n_copies"].to_numpy())[linked],
        })

    return verify


def similar_documents(
    documents: DataFrame, similarity: float = 0.8, n: int = 5, rows: int = 7, recall: float = 0.99,
) -> DataFrame:
    """``doc_id``, ``class_id``, ``n_links`` and ``n_copies`` for every row of ``documents``.

    ``n_links`` counts the other rows whose ``n``-gram sets have a Jaccard similarity of at
    least ``similarity``, ``n_copies`` the rows with an equal set, the row itself included.
    ``class_id`` is the smallest ``doc_id`` of the connected group. Texts of fewer than ``n``
    words count as one n-gram; null texts and texts without words stay alone. Rows that
    repeat a ``doc_id`` are compared like any others.

    Equal sets are compared once, whatever their number. A large bucket is compared in pairs
    of blocks of bounded size on many tasks, which give counts and one root per document, not
    pairs. The work on a bucket of near copies still grows with the square of its different
    texts, since each of their links is counted.
    """
    bands = band_count(similarity, rows, recall)
    texts = documents.select("doc_id", "text")
    signed = stored(texts.select("doc_id", _signer(n, bands, rows)("text").alias("s")).select("doc_id", "s.*"), "signatures")
    classes = stored(
        signed.where("digest is not null").groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n_copies"), F.first("n_ngrams").alias("n_ngrams"), F.first("bands").alias("bands")),
        "ngram-classes",
    )
    members = classes.select("digest", "n_ngrams", F.posexplode("bands").alias("band", "key"))
    blocks = F.greatest(F.ceil(F.count("*") / BLOCK_DOCUMENTS), F.ceil(F.sum("n_ngrams") / BLOCK_NGRAMS)).cast("int")
    buckets = stored(members.groupBy("band", "key").agg(F.count("*").alias("m"), blocks.alias("blocks")).where("m > 1"), "buckets")
    block = F.pmod(F.xxhash64("digest"), F.col("blocks")).cast("int")
    visits = (
        members.join(buckets, ["band", "key"]).select("digest", "band", "key", block.alias("block"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .groupBy("digest").agg(F.collect_list(F.struct("band", "key", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block")).alias("visits"))
    )

    def sets(text: pd.Series, digest: pd.Series) -> pd.Series:
        # The digest tells rows apart that share a doc_id; it also keeps this step after the join.
        grams = (ngram_hashes(t, n) for t in text)
        return pd.Series([g.tobytes() if _digest(g) == d else None for g, d in zip(grams, digest, strict=True)], dtype=object)

    met = (
        texts.join(classes.join(visits, "digest"), "doc_id")
        .withColumn("ngrams", F.pandas_udf(sets, "binary")("text", "digest"))
        .where("ngrams is not null").dropDuplicates(["digest"])
        .select("digest", "n_copies", "bands", "ngrams", F.explode("visits").alias("v")).select("*", "v.*").drop("v")
    )
    links = stored(
        met.groupBy("band", "key", "low", "high").applyInArrow(_verifier(similarity), "digest binary, root binary, n_links long"),
        "similar-links",
    )
    roots = connected_groups(links.select(F.col("digest").alias("a"), F.col("root").alias("b")))
    counts = links.groupBy("digest").agg(F.sum("n_links").alias("n_links"))
    rooted = classes.select("digest", "doc_id", "n_copies").join(roots.withColumnRenamed("node", "digest"), "digest", "left").withColumn("root", F.coalesce("root", "digest"))
    least = rooted.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    found = stored(rooted.join(least, "root").join(counts, "digest", "left").select("digest", "class_id", "n_copies", "n_links"), "similar-classes")
    return signed.select("doc_id", "digest").join(found, "digest", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"),
        (F.coalesce("n_links", F.lit(0)) + F.coalesce("n_copies", F.lit(1)) - 1).alias("n_links"),
        F.coalesce("n_copies", F.lit(1)).alias("n_copies"),
    )
