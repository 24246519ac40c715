"""Queries that run the corpus operators on a data directory, returning digests of large outputs."""

import hashlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
    xxhash64,
)

from housetide.llm import corpus, pii, search
from housetide.llm.arrays import sliced_arrow_udf
from housetide.llm.corpus import is_held_out, read_table
from housetide.llm.expressions import word_count
from housetide.llm.language import fit_language_model
from housetide.llm.sharding import assign_shards
from housetide.llm.simhash import find_near_duplicate_groups
from housetide.sources.scratch import materialize

_BYTES_PER_ID = 8


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards balanced by byte size, co-locating identical texts.

    Null text gets the same size and checksum as an empty string.
    """
    text = coalesce("text", lit(""))
    doc_sizes = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text).cast("long") + _BYTES_PER_ID).alias("size"),
        crc32(text).alias("text_crc32"),
        xxhash64(text).alias("text_hash"),
    )
    assignments = assign_shards(
        materialize(doc_sizes), corpus.NUM_SHARDS, col("size"), col("text_hash")
    )
    return assignments.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and whether it meets the threshold."""
    docs = read_table(spark, data_dir, "documents")
    score = corpus.train_quality_model(docs, data_dir).score("text")
    scored_docs = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored_docs.withColumn(
        "predicted", (col("score") >= corpus.QUALITY_THRESHOLD).cast("int")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the four base PII types."""
    docs = read_table(spark, data_dir, "documents")
    doc_spans = docs.select("doc_id", pii.find_spans("text").alias("found"))

    def filter_spans(recognizer: pii.Recognizer) -> Column:
        return F.filter("found", lambda span: span.kind == recognizer.kind)

    def format_spans(recognizers: Sequence[pii.Recognizer]) -> Column:
        spans = concat(*map(filter_spans, recognizers))
        parts = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(parts, ",")

    return doc_spans.select(
        "doc_id",
        *(
            size(filter_spans(r)).cast("long").alias(f"n_{r.kind}")
            for r in pii.BASE_RECOGNIZERS
        ),
        sha2(format_spans(pii.BASE_RECOGNIZERS), 256).alias("base_sha256"),
        format_spans(pii.RECOGNIZERS).alias("spans"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    tokenizer = corpus.load_tokenizer()
    decoder = tokenizer.decoder

    def summarize(id_lists: pa.Array) -> pa.Array:
        ids = [np.asarray(id_list.values).astype("<u4") for id_list in id_lists]
        texts = decoder.decode(id_lists).cast(pa.binary()).to_pylist()
        digests = (
            [hashlib.sha256(value).hexdigest() for value in column]
            for column in (ids, texts)
        )
        field_names = ["n_tokens", "ids_sha256", "decoded_sha256"]
        return pa.StructArray.from_arrays([list(map(len, ids)), *digests], field_names)

    # Spark runs chained UDFs in one Python worker, so token ids are never sent back to the JVM.
    summary_udf = sliced_arrow_udf(
        summarize, "n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
    docs = read_table(spark, data_dir, "documents")
    summaries = docs.select(
        "doc_id", summary_udf(tokenizer.encode("text")).alias("summary")
    )
    return summaries.select("doc_id", "summary.*")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding held-out documents from training."""
    docs = read_table(spark, data_dir, "documents")
    prediction = (
        fit_language_model(docs.filter(~is_held_out())).identify("text").alias("found")
    )
    return docs.select("doc_id", prediction).select(
        "doc_id",
        is_held_out().alias("held_out"),
        col("found.language").alias("lang_pred"),
        "found.score",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document contributes to the weighted mix and its source's target."""
    docs = read_table(spark, data_dir, "documents")
    doc_sizes = materialize(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    weighted_mix = corpus.build_weighted_mix(doc_sizes, col("size"))
    return weighted_mix.select("doc_id", "size", "source_size", "target", "taken")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    docs = read_table(spark, data_dir, "documents")
    groups = find_near_duplicate_groups(
        docs, corpus.SHINGLE_WORDS, corpus.MAX_BIT_DISTANCE
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 other embeddings by quantized inner product for each id divisible by 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    pivot_index = search.build_pivot_index(
        embeddings, search.quantize("embedding", 256)
    )
    return search.top_inner_products(pivot_index, col("vec_id") % 50 == 0, k=5)
