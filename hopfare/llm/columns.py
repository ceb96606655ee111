"""Column expressions shared by the corpus operators."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase only A-Z. Pure ASCII text uses ``lower``, which is equivalent and much faster."""
    translated = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold``, by CRC-32 of its string form. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def row_struct() -> Column:
    """Pack all columns into a struct named ``row`` to avoid name collisions with operator columns."""
    return F.struct("*").alias("row")


def row_hash() -> Column:
    """Hash the :func:`row_struct` column as a deterministic tiebreaker that works for any column types."""
    return F.xxhash64(F.col("row").cast("string"))
