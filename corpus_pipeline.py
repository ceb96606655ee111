"""Turn raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the corpus directory, whose labelled
rows are used to train the two classifiers. Every stage but the last filters rows and leaves the schema
unchanged. Texts are never truncated and null text is treated as empty. Null ids and duplicate rows are
processed like any other document, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from hopfare.llm.corpus import Corpus, build_training_pieces
from hopfare.llm.exact_dedup import drop_exact_duplicates
from hopfare.llm.language import filter_by_language
from hopfare.llm.packing import pack_pieces
from hopfare.llm.simhash import drop_near_duplicates
from hopfare.llm.toxicity import drop_toxic
from hopfare.runtime import materialize, repartition_to_cores


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.3 or more."""
    return drop_toxic(
        repartition_to_cores(docs), Corpus(spark, sf_dir).toxicity_model()
    )


def remove_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no letters, or where no known language covers at least half the text."""
    return filter_by_language(
        repartition_to_cores(docs), Corpus(spark, sf_dir).language_identifier()
    )


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates transitively (SimHash Hamming distance <= 3) and keep the smallest id."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's chunks, with their token ``ids`` and positions in 4096-token sequences."""
    return pack_pieces(materialize(build_training_pieces(repartition_to_cores(docs))))


STAGES = [
    ("toxicity", remove_toxic),
    ("language_id", remove_unidentified),
    ("exact_dedup", remove_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = Corpus(spark, sf_dir)["documents"]
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
