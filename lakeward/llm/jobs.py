"""Ready-to-run jobs over the corpus tables: each takes ``(spark, data_dir)`` and reads the
whole of its tables.  They add digests of what the operators return, so that results can be
compared without their texts."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeward.llm import (
    decontamination,
    exact_copies,
    languages,
    mixing,
    packing,
    pseudonyms,
    quality,
    repeated_lines,
    secrets,
    similar_documents,
    vector_codes,
)
from lakeward.sources.tables import read_table
from lakeward.workspace import Scratch


def _part_of(doc_id: Column, parts: int) -> Column:
    """A part from 0 to ``parts`` - 1 for each document, by its id alone."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % parts


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return exact_copies.exact_copies(read_table(spark, data_dir, "documents", ["doc_id", "text"]), all_digests=True)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with what it shares with the benchmark's items."""
    found = decontamination.shared_passages(
        read_table(spark, data_dir, "documents", ["doc_id", "text"]), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated", "longest_match")


def quality_labels(labels: DataFrame) -> DataFrame:
    """The labels that a quality model may learn from: two thirds; the last third measures it."""
    return labels.where(_part_of(F.col("doc_id"), 3) != 1).select("doc_id", F.col("quality").alias("label"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score, from a model trained on the labelled ones."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    model = quality.train_quality(docs, quality_labels(read_table(spark, data_dir, "labels")))
    scored = quality.score_quality(docs, model)
    return scored.select("doc_id", (_part_of(F.col("doc_id"), 3) == 1).alias("held_out"), "score",
                         F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"))


def packed_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Every piece of the documents' tokens with its place in the training sequences."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack_documents(read_table(spark, data_dir, "documents", ["doc_id", "text"]), tokenizer)
    pieces = pieces.withColumn("length", (F.octet_length("ids") / 4).cast("long"))
    return packing.piece_checksums(pieces).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the group of near-copies that it belongs to."""
    return similar_documents.similar_documents(read_table(spark, data_dir, "documents", ["doc_id", "text"]))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the number and places of the secrets in it."""
    found = secrets.find_secrets(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
    kinds = ("assign", "access", "hex")

    def listed(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    counts = [F.expr(f"cast(size(filter(spans, s -> s.kind = '{k}')) AS long)").alias(f"n_{k}") for k in kinds]
    base = "filter(spans, s -> s.kind IN ('{}'))".format("', '".join(kinds))
    return found.select("doc_id", *counts, F.expr(f"sha2({listed(base)}, 256)").alias("base_sha256"), F.expr(listed("spans")).alias("spans"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language, from models trained on three quarters of the known ones.

    ``unusual`` marks texts that their language's model finds stranger than nearly all texts of
    that language in a tenth of those, which is kept out of the models to set these limits."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text", "lang"])
    known, held_out = docs.where("lang is not null"), _part_of(F.col("doc_id"), 4) == 2
    known, measures = known.where(~held_out), F.pmod(F.xxhash64("doc_id"), F.lit(10)) == 0
    # every language's first text is learned, however few it has
    first = known.groupBy("lang").agg(F.min("doc_id").alias("doc_id")).select("doc_id")
    models = languages.train_languages(known.where(~measures).unionByName(known.where(measures).join(first, "doc_id", "left_semi")))
    limits = languages.rejection_limits(known.where(measures).join(first, "doc_id", "left_anti"), models)
    most = F.create_map(*[F.lit(x) for pair in limits.items() for x in pair]) if limits else F.lit(None).cast("map<string,double>")
    return languages.predict_languages(docs, models).select(
        "doc_id", held_out.alias("held_out"), F.coalesce("lang", F.lit("und")).alias("lang_pred"),
        "score", (F.col("cross_entropy") > F.get(F.map_values(F.map_filter(most, lambda k, _: k == F.col("lang"))), F.lit(0))).alias("unusual"))


def repeated_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of the documents, with its group of near-equal lines and whether it stays."""
    return repeated_lines.repeated_lines(read_table(spark, data_dir, "documents", ["doc_id", "text"]))


def pseudonymised_documents(spark: SparkSession, data_dir: str, key: bytes | None = None) -> DataFrame:
    """Every document's text with pseudonyms for the personal data in it.

    The secret ``key`` is by default the environment variable ``PSEUDONYM_KEY``; without one the job fails."""
    key = key or os.environ["PSEUDONYM_KEY"].encode()
    return pseudonyms.pseudonymise(read_table(spark, data_dir, "documents", ["doc_id", "text"]), key)


def vector_codes_with_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable embedding's code with its error, that of its label, and a digest of the codebooks."""
    coded, books = vector_codes.compress_vectors(read_table(spark, data_dir, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.try_sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def mixed_documents(spark: SparkSession, data_dir: str, weights: tuple[float, ...] = (5, 2, 1)) -> DataFrame:
    """Every document with how many words a mix takes of it, whose sources, in code-point order
    and null last, have the ``weights`` in turn."""
    scratch = Scratch(spark, "mixed-documents")
    placed = mixing.word_places(read_table(spark, data_dir, "documents", ["doc_id", "source", "text"]), scratch)
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.get(F.array(*map(F.lit, weights)), (number - 1) % len(weights))
    targets = scratch.write("targets", mixing.source_targets(placed, placed.select("source").distinct().withColumn("weight", weight)))
    taken = mixing.mix_sources(placed, targets, scratch).groupBy(F.col("doc_id").alias("id")).agg(F.sum("words").alias("taken"))
    named = targets.withColumnRenamed("source", "s")
    return placed.join(named, F.col("source").eqNullSafe(F.col("s"))).join(taken, F.col("doc_id").eqNullSafe(F.col("id")), "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
