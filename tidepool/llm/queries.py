"""The corpus jobs over a folder of tables: each takes (spark, folder) and covers whole tables."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.columns import bound, in_small_batches
from tidepool.llm.integer_vectors import decimal_list
from tidepool.llm.labelled import is_held_out, with_labels
from tidepool.llm.neighbours import nearest_neighbours
from tidepool.llm.packing import pack_documents
from tidepool.llm.personal_data import find_personal_data
from tidepool.llm.piece_encoding import decode_pieces, encode_documents
from tidepool.llm.quality import fit_quality, quality_score, text_statistics
from tidepool.llm.quality_rules import RULES, first_failed_rule, order_rules, repeated_lines_count, repeated_words, symbol_count, text_words
from tidepool.llm.repeated_lines import without_repeated_lines
from tidepool.llm.similar_documents import similar_documents
from tidepool.llm.token_counts import token_count
from tidepool.llm.toxicity import find_toxicity, fit_toxicity
from tidepool.llm.vector_clusters import cluster_vectors
from tidepool.llm.vector_codes import compress_vectors
from tidepool.session import stored
from tidepool.sources.tables import read_table


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return in_small_batches(read_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document: a score from 0 to 1, and 1 where it reaches 0.3.

    Texts that are null or empty are scored by the statistics of an empty text.
    """
    documents = _documents(spark, folder)
    described = stored(documents.select("doc_id", text_statistics(F.col("text")).alias("statistics")), "text-statistics")
    model = fit_quality(stored(with_labels(described, read_table(spark, folder, "labels"), "quality"), "quality-sample"))
    return described.select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), quality_score(model, F.col("statistics")).alias("score"),
    ).withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document: a score from 0 to 1, and 1 where it reaches 0.5.

    ``passages`` lists the toxic passages by word position. Empty and null texts have none.
    """
    documents = _documents(spark, folder).select("doc_id", "text")
    model = fit_toxicity(stored(with_labels(documents, read_table(spark, folder, "labels"), "toxic"), "toxicity-sample"))
    return documents.select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), find_toxicity(model, F.col("text")).alias("found"),
    ).select("doc_id", "held_out", "found.score", (F.col("found.score") >= 0.5).cast("int").alias("predicted"), "found.passages")


def similar_document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Class, number of similar documents and number of copies of every document."""
    return similar_documents(_documents(spark, folder))


def line_deduplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the lines removed that stand, exactly or nearly, in an earlier place."""
    return without_repeated_lines(_documents(spark, folder).select("doc_id", "text"))


def packed_sequences(spark: SparkSession, folder: str, ranks_file: str | None = None) -> DataFrame:
    """All documents packed into sequences of 1024 tokens, one row per piece with its checksum."""
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = pack_documents(_documents(spark, folder), ranks_file)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts, a digest of the four basic kinds, and all spans."""
    found = _documents(spark, folder).select("doc_id", find_personal_data(F.col("text")).alias("found"))
    basic = ("email", "ip", "card", "phone")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    count = lambda kind: F.size(F.filter("found", lambda s: s.kind == kind)).cast("long")
    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in basic],
        F.sha2(listed(F.filter("found", lambda s: s.kind.isin(*basic))), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"), F.col("found").alias("findings"),
    )


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of every document and whether the quality rules keep it."""
    documents = _documents(spark, folder)
    # The basic verdict below already covers these two.
    rest = {name: rule for name, rule in RULES.items() if name not in ("too few words", "repeated phrases")}
    order = order_rules(documents, rest)
    counted = documents.select(
        "doc_id", "text", bound(text_words(F.col("text")), lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            repeated_words(w).cast("long").alias("n_repeat_words"))).alias("w"),
    )
    failed = (F.col("w.n_words") < 50) | (100 * F.col("w.n_repeat_words") > 50 * F.col("w.n_words"))
    return counted.select(
        "doc_id", "w.n_words", "w.word_chars", symbol_count(F.col("text")).cast("long").alias("n_symbols"),
        repeated_lines_count(F.col("text")).cast("long").alias("n_dup_lines"), "w.n_repeat_words", failed.alias("base_failed"),
        F.when(failed, False).otherwise(first_failed_rule(F.col("text"), order, rest).isNull()).alias("kept"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other vectors, by cosine, of every fiftieth vector id."""
    return nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def document_token_counts(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Number of tokens of every document under the piece model."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return _documents(spark, folder).select("doc_id", token_count(F.col("text"), model_file).alias("n_tokens"))


def piece_encoded_documents(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives back its text."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encode_documents(_documents(spark, folder), model_file)
    restored = decode_pieces(F.col("ids"), model_file) == F.coalesce("text", F.lit(""))
    return encoded.select("doc_id", "ids", restored.alias("restored"))


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable vector as four codebook entries in hex, with its error and that of its label.

    ``codebooks_sha256`` is the checksum of all codebook numbers in decimal, joined by commas.
    """
    codes, codebooks = compress_vectors(read_table(spark, folder, "embeddings"))
    codes = stored(codes, "vector-codes")
    # Stored, so that adaptive execution may split a frequent label in the join.
    by_label = stored(codes.groupBy(F.col("source.label").alias("of_label")).agg(F.sum("error").alias("label_error")), "label-errors")
    return codes.join(by_label, codes["source.label"].eqNullSafe(by_label["of_label"])).select(
        "source.vec_id", F.lower(F.array_join(F.transform("code", lambda e: F.lpad(F.hex(e), 2, "0")), "")).alias("code"),
        "error", "label_error", F.lit(hashlib.sha256(decimal_list(codebooks.ravel())).hexdigest()).alias("codebooks_sha256"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every vector of 64 components, its distance, and distances summed by cluster and in all.

    Clusters start at the vectors whose ids have the smallest checksums, so the start is spread evenly
    and the same in each run.
    """
    spread = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    clustered, centroids = cluster_vectors(read_table(spark, folder, "embeddings"), spread)
    clustered = stored(clustered, "vector-clusters")
    inertia = [0] * max(len(centroids), 1)
    for r in clustered.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect():
        inertia[r.cluster] = r.inertia
    digests = [hashlib.sha256(decimal_list(c)).hexdigest() for c in centroids] or [""]
    of_cluster = lambda values: F.get(F.array(*map(F.lit, values)), F.col("cluster"))
    return clustered.select(
        "source.vec_id", "cluster", "distance", of_cluster(inertia).cast("long").alias("cluster_inertia"),
        F.lit(sum(inertia)).cast("long").alias("inertia"), of_cluster(digests).alias("centroid_sha256"))
