"""Review sources for the daily job, each of which lands its data in the raw zone."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillvoice.schemas import REVIEW_FILE
from tillvoice.sizing import ensure_min_parallelism
from tillvoice.sources.raw_csv import CsvFiles, write_csv
from tillvoice.sources.raw_zone import RawZone, list_files


@dataclass(frozen=True)
class ReviewTable:
    """A DataFrame of reviews, exported to the raw zone as CSV."""

    reviews: DataFrame

    def version(self) -> object:
        return self.reviews

    def land(self, folder: str) -> None:
        write_csv(
            ensure_min_parallelism(self.reviews.select(REVIEW_FILE.names)), folder
        )

    def landed(self, folder: str) -> CsvFiles:
        return CsvFiles.open(self.reviews.sparkSession, folder)


@dataclass(frozen=True)
class ReviewFiles:
    """A review file or directory of files, copied to the raw zone byte for byte."""

    spark: SparkSession
    path: str

    def version(self) -> object:
        return (
            list_files(self.spark, self.path).agg(F.bit_xor(F.xxhash64("*"))).first()[0]
        )

    def land(self, folder: str) -> None:
        RawZone(self.spark, folder).land_files(self.path, mirror=True)

    def landed(self, folder: str) -> CsvFiles:
        return RawZone(self.spark, folder).open_csv()


@dataclass(frozen=True)
class ReviewUploads:
    """A log of uploaded files. The latest upload per object key is stored byte for byte."""

    uploads: DataFrame

    def version(self) -> object:
        return self.uploads

    def land(self, folder: str) -> None:
        RawZone(self.uploads.sparkSession, folder).land(self.uploads)

    def landed(self, folder: str) -> CsvFiles:
        return RawZone(self.uploads.sparkSession, folder).open_csv()


ReviewSource = ReviewTable | ReviewFiles | ReviewUploads
