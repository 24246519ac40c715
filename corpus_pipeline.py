"""Text corpus pipeline: quality filtering, deduplication, PII redaction, mixing and tokenization.

Each stage takes a Spark session, the previous stage's output, and the input table directory.
Every stage except the last preserves its input columns, including any extra ones. Text is never
truncated, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from housetide.llm import corpus
from housetide.llm.expressions import pack_rows, unpack_rows, word_count
from housetide.llm.mixing import expand_to_whole_documents
from housetide.llm.pii import find_spans, redact
from housetide.llm.simhash import drop_near_duplicates
from housetide.session import start_session
from housetide.sources.scratch import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the ``labels`` table.

    Null text is scored as an empty string, and duplicate rows get the same prediction. If no
    document has a training label, all documents are kept.
    """
    return corpus.train_quality_model(docs, sf_dir).accepted(
        docs, corpus.QUALITY_THRESHOLD
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates, keeping the document with the smallest ID in each cluster.

    Null and blank texts form one cluster, null IDs sort last, and identical rows are deduplicated.
    """
    return drop_near_duplicates(docs, corpus.SHINGLE_WORDS, corpus.MAX_BIT_DISTANCE)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as ``<EMAIL>`` and update ``n_chars`` for redacted rows.

    No rows are dropped. Rows without PII, including those with null text, are unchanged.
    """
    redacted = pack_rows(docs, text=redact("text", find_spans("text")))
    is_redacted = col("text") != col("row.text")
    n_chars = when(is_redacted, length("text")).otherwise(col("row.n_chars"))
    row = col("row").withField("text", col("text")).withField("n_chars", n_chars)
    return unpack_rows(redacted.select(row.alias("row")))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents to match each source's target share of words.

    A null source is treated as its own group. Documents with no words are dropped.
    """
    packed = pack_rows(docs, doc_id=col("doc_id"), source=col("source"))
    return unpack_rows(
        expand_to_whole_documents(
            corpus.build_weighted_mix(packed, word_count("row.text"))
        )
    )


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``. Null text produces no tokens."""
    encoded = docs.withColumn("token_ids", corpus.load_tokenizer().encode("text"))
    return encoded.withColumn("n_tokens", size("token_ids").cast("long")).drop("text")


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each),
    ("pii", mask_personal_data),
    ("source_mixing", mix_to_weights),
    ("bpe_encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet."""
    docs = corpus.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline on a directory of input tables and write the token IDs as Parquet."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data-dir", required=True, help="the folder of documents and labels"
    )
    parser.add_argument("--output", required=True, help="a new folder for the result")
    options = parser.parse_args()
    run(start_session(), options.data_dir).write.parquet(options.output)


if __name__ == "__main__":
    main()
