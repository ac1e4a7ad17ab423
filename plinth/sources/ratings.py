"""Movie ratings: parsing and CSV reading.

A valid rating row has a movie, a rating and a user. Ratings are not range
checked, and repeated rows and re-ratings each count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RATING_COLUMNS = ("user_id", "movie_id", "rating", "rated_at")


def parse_ratings(ratings: DataFrame) -> DataFrame:
    """All rows reordered to ``(user_id, movie_id, rating, rated_at)`` with a
    ``reason`` that is NULL for valid rows."""
    reason = (F.when(F.col("movie_id").isNull(), F.lit("movie_id is null"))
              .when(F.col("rating").isNull(), F.lit("rating is null"))
              .when(F.col("user_id").isNull(), F.lit("user_id is null")))
    return ratings.select("user_id", "movie_id", "rating", "rated_at", reason.alias("reason"))


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """``(user_id, movie_id, rating, rated_at)`` of the rows with no NULL field."""
    return ratings.where(F.col("movie_id").isNotNull() & F.col("rating").isNotNull()
                         & F.col("user_id").isNotNull()).select(*RATING_COLUMNS)


def quarantined_ratings(ratings: DataFrame) -> DataFrame:
    """Rows with a NULL movie, rating or user, with the reason."""
    return parse_ratings(ratings).where(F.col("reason").isNotNull())


def read_ratings_csv(spark: SparkSession, path: str, infer: bool = True) -> DataFrame:
    """Read CSV rating files with a header line in every file.

    With ``infer`` the column types come from a pass over the data (integers
    here); otherwise the known schema ``movieId, rating, userId`` as INT is
    used, which avoids the extra pass on large inputs. Empty fields are NULL.
    """
    reader = spark.read.option("header", "true").option("mode", "FAILFAST")
    if infer:
        reader = reader.option("inferSchema", "true")
    else:
        reader = reader.schema("movieId int, rating int, userId int")
    return reader.csv(path)
