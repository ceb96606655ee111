"""Maintain the cache's lookup records from a stream of partial writes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopfare.operators.cache import FIELD_KEY, explode_write_entries
from hopfare.sources.stored import OutputFolder
from hopfare.streaming.runner import StreamJob, for_each_version

CACHE_RECORDS_SCHEMA = (
    "cache_key string, record map<string,string>, field_count int, last_seq bigint,"
    " field_seqs array<bigint>"
)


def apply_writes(records: DataFrame, writes: DataFrame) -> DataFrame:
    """Merge partial writes into the cache records, keeping the latest value of each field.

    ``field_seqs`` stores the ``seq`` of the write that set each entry of ``record``, so stale or
    duplicate writes have no effect.
    """
    existing_entries = records.selectExpr(
        "cache_key",
        "inline(arrays_zip(map_keys(record), map_values(record), field_seqs)) AS (field, value, seq)",
        "-1 AS position",
    )
    new_entries = (
        explode_write_entries(writes)
        .where("value IS NOT NULL")
        .select(*existing_entries.columns)
    )
    return (
        existing_entries.union(new_entries)
        .groupBy(*FIELD_KEY)
        .agg(F.max(F.struct("seq", "position", "value")).alias("winner"))
        .groupBy("cache_key")
        .agg(
            F.expr(
                "sort_array(collect_list((field, winner.value, winner.seq))) AS fields"
            )
        )
        .selectExpr(
            "cache_key",
            "map_from_arrays(fields.field, fields.value) AS record",
            "size(fields) AS field_count",
            "array_max(fields.seq) AS last_seq",
            "fields.seq AS field_seqs",
        )
    )


def start_cache_upsert(
    writes: DataFrame, output: OutputFolder, interval: str | None = None
) -> StreamJob:
    """Upsert one row per cache key into the ``records`` table."""
    table = output.table("records", CACHE_RECORDS_SCHEMA, keys=["cache_key"])

    def process_batch(batch_df: DataFrame, version: int) -> None:
        table.upsert(
            apply_writes(table.lookup(batch_df, version - 1), batch_df), version
        )

    return StreamJob(
        for_each_version(writes, process_batch, output, interval), table.read
    )
