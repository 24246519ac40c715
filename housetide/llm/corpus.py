"""Corpus table loading and shared operator settings."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from housetide.llm.bpe import Tokenizer
from housetide.llm.mixing import mix_sources, assign_cyclic_weights
from housetide.llm.quality import QualityModel, fit_quality_model

NUM_SHARDS = 24
QUALITY_THRESHOLD = 0.7
SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MAX_REPEATS = 2
TOKENIZER_FILE = "byte_bpe_50k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 25% held out from all training; null for a null id."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def train_quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Train a quality classifier on the labels in ``data_dir``, excluding held-out documents."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return fit_quality_model(docs, labels.filter(~is_held_out()))


def build_weighted_mix(docs: DataFrame, size: Column) -> DataFrame:
    """Mix sources to 1.5x the corpus size with cyclic weights 3, 1, 2, using each at most twice."""
    weights = assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    return mix_sources(docs, weights, size, MIX_BUDGET, MAX_REPEATS, NUM_SHARDS)


def load_tokenizer(tokenizer_dir: str | None = None) -> Tokenizer:
    """Load the byte-level BPE tokenizer from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return Tokenizer(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
