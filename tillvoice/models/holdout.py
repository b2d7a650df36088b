"""Deterministic evaluation splits by row ID, so assignments stay stable as tables grow."""

from pyspark.sql import Column
from pyspark.sql import functions as F

NUM_FOLDS = 5


def assign_fold(id_col: str) -> Column:
    """Return the zero-based cross-validation fold of each row."""
    return F.pmod(id_col, F.lit(NUM_FOLDS)).cast("int")


def assign_split(id_col: str) -> Column:
    """Return ``holdout`` for the first fold and ``train`` for the others."""
    return F.when(assign_fold(id_col) == 0, "holdout").otherwise("train")
