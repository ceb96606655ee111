"""Read the marketplace's input tables with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from hopfare.schemas import SCHEMAS, WEIGHT
from hopfare.sources.folders import Folder

# Fail on type mismatches in text formats instead of silently producing nulls.
_READ_OPTIONS = {
    "csv": {"header": "true", "multiLine": "true", "escape": '"', "mode": "FAILFAST"},
    "json": {"mode": "FAILFAST"},
}


class Tables:
    """Reader for the input tables in a folder, each a file or folder named ``<table>.<file_format>``.

    Pass a table name as a keyword argument to override that table's location.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        file_format: str = "parquet",
        **locations: str | None,
    ):
        unknown_tables = sorted(locations.keys() - SCHEMAS.keys())
        if unknown_tables:
            raise ValueError(f"No such table: {', '.join(unknown_tables)}")
        self.spark = spark
        self._folder = str(folder).rstrip("/")
        self._format = file_format
        self._locations = locations

    def location(self, table: str) -> str:
        return self._locations.get(table) or f"{self._folder}/{table}.{self._format}"

    def size(self, table: str) -> int:
        """Return the table's storage size in bytes."""
        return Folder(self.spark, self.location(table)).size()

    def __getitem__(self, table: str) -> DataFrame:
        if table == "products" and self._format != "csv":
            return self._products()
        return self._load(table, SCHEMAS[table])

    def _load(self, table: str, schema: StructType) -> DataFrame:
        options = _READ_OPTIONS.get(self._format, {})
        return self.spark.read.load(
            self.location(table), self._format, schema, **options
        )

    def _products(self) -> DataFrame:
        """Read products, whose ``weight`` some exports name ``weight_fee``. CSV matches by position."""
        extended_schema = StructType(
            [*SCHEMAS["products"], StructField("weight_fee", WEIGHT)]
        )
        products = self._load("products", extended_schema)
        return products.withColumn("weight", F.coalesce("weight", "weight_fee")).drop(
            "weight_fee"
        )
