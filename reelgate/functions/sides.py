"""Maps between the sides of a pair (movie or rating) and their topic or store names."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from reelgate.schemas import MOVIE, RATING
from reelgate.settings import Stores, Topics


def side_to_name(names: Topics | Stores, side: str = "side") -> Column:
    return when(col(side) == MOVIE, names.movies).otherwise(names.ratings)


def side_from_name(names: Topics | Stores, column: str) -> Column:
    """Map the topic or store name in ``column`` to its side, or null if the name is unknown."""
    return when(col(column) == names.movies, MOVIE).when(
        col(column) == names.ratings, RATING
    )
