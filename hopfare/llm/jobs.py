"""Runnable corpus jobs. Each applies one operator to a full table in a :class:`Corpus` directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopfare.llm.columns import in_fold, text_or_empty
from hopfare.llm.corpus import (
    SUBWORD_MODEL,
    Corpus,
    held_out,
    resolve_tokenizer_path,
    build_training_pieces,
)
from hopfare.llm.embedding_dedup import link_embeddings
from hopfare.llm.exact_dedup import mark_exact_duplicates
from hopfare.llm.language import identify_languages
from hopfare.llm.ngram_model import score_documents, train_ngram_model
from hopfare.llm.packing import pack_pieces
from hopfare.llm.piece_model import read_piece_model
from hopfare.llm.sharding import assign_shards
from hopfare.llm.simhash import group_near_duplicates
from hopfare.llm.subwords import encode_and_decode
from hopfare.llm.toxicity import DEFAULT_THRESHOLD, score_toxicity
from hopfare.runtime import materialize, repartition_to_cores


def simhash_groups(
    spark: SparkSession, source: str, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Compute the SimHash fingerprint and near-duplicate group of each document."""
    return group_near_duplicates(
        repartition_to_cores(Corpus(spark, source)["documents"]),
        shingle_words,
        max_distance,
    )


def balanced_shards(spark: SparkSession, source: str, shards: int = 8) -> DataFrame:
    """Return the shard, slot and text checksum of each document.

    ``law`` identifies the balancing guarantee: shards are roughly equal in bytes. Assignment depends on the
    whole corpus, so ``grown_shard`` (the document's shard if one more shard were added) is always null.
    """
    checksum = F.crc32(text_or_empty()).alias("text_crc32")
    return assign_shards(
        Corpus(spark, source)["documents"], shards, carry=[checksum]
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def embedding_groups(
    spark: SparkSession, source: str, threshold: float = 0.95
) -> DataFrame:
    """Compute the near-duplicate count and group of each embedding, by cosine similarity."""
    return link_embeddings(Corpus(spark, source)["embeddings"], threshold)


def toxicity_scores(
    spark: SparkSession, source: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Learn a toxicity lexicon from the training split's labels, and score every document with it."""
    corpus = Corpus(spark, source)
    return score_toxicity(
        repartition_to_cores(corpus["documents"]), corpus.toxicity_model()
    ).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
        F.size("hits").alias("n_hits"),
    )


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Train a language identifier on the training split, and predict the language of every document."""
    corpus = Corpus(spark, source)
    predictions_df = identify_languages(
        repartition_to_cores(corpus["documents"]), corpus.language_identifier()
    )
    return predictions_df.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def subword_ids(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids, and check whether they decode to the original text."""
    model = read_piece_model(resolve_tokenizer_path(SUBWORD_MODEL, tokenizer_dir))
    documents = Corpus(spark, source)["documents"].select(
        "doc_id", text_or_empty().alias("text")
    )
    encoded_df = repartition_to_cores(documents).withColumn(
        "coded", encode_and_decode(F.col("text"), model)
    )
    return encoded_df.selectExpr(
        "doc_id",
        "bigint(size(coded.ids)) AS n_tokens",
        "coded.ids",
        "coded.decoded = text AS round_trip",
    )


def exact_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Map each document to the one that is kept from its group of exact duplicates."""
    return mark_exact_duplicates(Corpus(spark, source)["documents"])


def ngram_scores(spark: SparkSession, source: str, order: int = 2) -> DataFrame:
    """Train an n-gram model on 90% of the documents, and compute the log probability of every document."""
    documents = repartition_to_cores(Corpus(spark, source)["documents"])
    is_held_out = in_fold(10, 0)
    model = train_ngram_model(documents.where(~is_held_out), order)
    return score_documents(documents, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.smoothing.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def packed_sequences(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed training sequences, with its checksum."""
    pieces_df = build_training_pieces(
        repartition_to_cores(Corpus(spark, source)["documents"]), tokenizer_dir
    )
    return pack_pieces(materialize(pieces_df.drop("ids")))
