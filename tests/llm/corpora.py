"""Small synthetic corpora and helpers for the tests."""

import random
import re
import string

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Synthetic languages, each with its own set of syllables.
SYLLABLES = {
    "aa": "ka lo mi ren tu sha bel no vi dar".split(),
    "bb": "zür ök pff äch gru ßen wöl krü tz ung".split(),
    "cc": "же ни ко ла ту ры мо ща де пу".split(),
}

# Output and intermediate column names used by the operators, plus some names that need escaping.
CONFLICTING_COLUMN_NAMES = (
    "row member bits words word mask repeats text_sha256 place verdict score kept stays vertex group"
    " size tokens shard slot rank count length start ids pieces read _block a.b `odd`"
).split()


def generate_text(seed: int, num_words: int = 60, language: str = "aa") -> str:
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\v\f"),
    (4, "One"),
    (5, "two WORDS"),
    (6, "Two\twords\n"),
    (7, "two words"),
    (
        8,
        "Émile İstanbul ΣΊΣΥΦΟΣ \N{KELVIN SIGN}elvin a\N{NO-BREAK SPACE}b é \0 😀 漢字",
    ),
    (
        9,
        "émile İstanbul ΣΊΣΥΦΟΣ \N{KELVIN SIGN}elvin a\N{NO-BREAK SPACE}b é \0 😀 漢字",
    ),
    (10, "12345 !!! 678"),
    (11, generate_text(11)),
    (11, generate_text(11)),
    (11, generate_text(12)),
    (None, generate_text(13)),
    (None, generate_text(13)),
    (None, generate_text(11)),
    (-(2**63), generate_text(14)),
    (2**63 - 1, generate_text(14).upper()),
    (12, generate_text(15, 60_000)),
    (13, "x" * 5000),
]


def table(rows: list[tuple]) -> pa.Table:
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()})
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from (id, text[, language]) rows, adding a column for each conflicting name."""
    conflicting_cols = [F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES]
    tags = F.create_map(F.lit("made"), F.lit("up")).alias("tags")
    return (
        spark.createDataFrame(table(rows))
        .repartition(3)
        .select("*", *conflicting_cols, tags)
    )


def query_documents(rows: list[tuple], sql: str) -> list[tuple]:
    with duckdb.connect() as conn:
        return conn.register("documents", table(rows)).execute(sql).fetchall()


def find_connected_components(num_vertices: int, has_edge) -> list[set[int]]:
    """Return the connected component of each vertex in the graph defined by ``has_edge``."""
    components = [{vertex} for vertex in range(num_vertices)]
    for left in range(num_vertices):
        for right in range(left):
            if right not in components[left] and has_edge(left, right):
                merged = components[left] | components[right]
                for vertex in merged:
                    components[vertex] = merged
    return components


def min_non_null(ids) -> int | None:
    return min((id_ for id_ in ids if id_ is not None), default=None)


def get_physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()
