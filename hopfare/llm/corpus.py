"""Access to a folder of corpus tables, and the models and tokenizers shared by the jobs and pipeline.

The folder contains ``documents.parquet`` (``doc_id``, ``text``, ``lang``), ``labels.parquet``
(``doc_id``, ``toxic``) and ``embeddings.parquet`` (``vec_id``, ``embedding``).
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession

from hopfare.llm.columns import in_fold
from hopfare.llm.language import LanguageIdentifier, train_identifier
from hopfare.llm.packing import split_into_pieces
from hopfare.llm.toxicity import ToxicityModel, train_toxicity

SUBWORD_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "7m"


class Corpus:
    def __init__(self, spark: SparkSession, folder: str):
        """Set a small Arrow batch size on the session unless one is already configured.

        Executors hold several off-heap copies of each batch, and text data fills any batch size limit.
        """
        if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
            spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
        self._spark = spark
        self._folder = str(folder).rstrip("/")

    def __getitem__(self, table: str) -> DataFrame:
        return self._spark.read.parquet(f"{self._folder}/{table}.parquet")

    def toxicity_model(self) -> ToxicityModel:
        return train_toxicity(self["documents"], self["labels"].where(~held_out()))

    def language_identifier(self) -> LanguageIdentifier:
        return train_identifier(self["documents"].where(~held_out()))


def held_out() -> Column:
    """Return a predicate for the 25% of documents held out of classifier training for evaluation."""
    return in_fold(4, 2)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a file in ``folder``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def build_training_pieces(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces for sequence packing, each with a checksum of its token ids."""
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    pieces = split_into_pieces(
        documents, tokenizer_path, END_OF_DOCUMENT_ID, by_word=True
    )
    return pieces.selectExpr(
        "doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens", "ids"
    )
