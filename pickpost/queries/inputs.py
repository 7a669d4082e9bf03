"""Folder layout and readers for the input tables."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from pickpost.operators.matrix.items import ItemMatrix
from pickpost.operators.matrix.ratings import RatingMatrix
from pickpost.operators.recommend.similarity import correlation
from pickpost.sources.catalogue import Catalogue
from pickpost.sources.mail import MailFiles
from pickpost.sources.purchases import Purchases
from pickpost.sources.ratings import cell_ratings
from pickpost.sources.tables import CELLS_SCHEMA, PUTS_SCHEMA, read_table

# Training cutoff for models that are evaluated or applied later: ratings at or after it are held out.
HOLDOUT_START = datetime(2024, 6, 1, tzinfo=timezone.utc)


class Inputs:
    """Paths and readers for the Parquet tables in one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.master_path = self.path("item_master")
        self.cells_path = self.path("rating_cells")
        self.puts_path = self.path("rating_puts")
        self.mail_paths = tuple(
            map(self.path, ("recipient_lines", "search_lines", "posting_lines"))
        )
        self.mail = MailFiles(spark, *self.mail_paths)

    def path(self, table_name: str) -> str:
        return f"{self.folder}/{table_name}.parquet"

    def cells(self) -> DataFrame:
        return read_table(self.spark, self.cells_path, CELLS_SCHEMA)

    def puts(self) -> DataFrame:
        return read_table(self.spark, self.puts_path, PUTS_SCHEMA)

    def catalogue(self) -> Catalogue:
        return Catalogue.read(self.spark, self.master_path)

    def ratings(self) -> DataFrame:
        return cell_ratings(self.cells())

    def matrix(self) -> RatingMatrix:
        """Build the rating matrix from all users and ratings."""
        return RatingMatrix.of(self.ratings(), self.catalogue())

    def positive_matrix(self) -> RatingMatrix:
        """Build the matrix of positive ratings, excluding users who have none."""
        return RatingMatrix.of_positive(self.ratings(), self.catalogue())

    def model(self) -> tuple[ItemMatrix, RatingMatrix]:
        """Return the correlation model and the materialized rating matrix it is computed from."""
        matrix = self.matrix().stored()
        return correlation(matrix), matrix

    def purchases(self) -> Purchases:
        paths = map(self.path, ("orders", "lineitem", "part"))
        return Purchases(*(self.spark.read.parquet(path) for path in paths))
