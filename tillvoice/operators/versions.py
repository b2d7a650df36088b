"""Select the latest version of each record, where a version may span multiple rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillvoice.operators.joins import lookup_join
from tillvoice.operators.ranking import top_per_group


def latest_versions(
    incoming_df: DataFrame,
    key_cols: Sequence[str],
    version_cols: Sequence[str],
    stored_df: DataFrame | None = None,
) -> DataFrame:
    """Return the incoming rows of each key's latest version, if newer than any in ``stored_df``.

    This makes updates safe against duplicate and out-of-order delivery. Keys are compared with
    null-safe equality, and a null version sorts as the oldest.
    """
    join_keys = [*key_cols, *version_cols]
    versions = incoming_df.select(*join_keys, F.lit(False).alias("_is_stored"))
    if stored_df is not None:
        versions = versions.union(stored_df.select(*join_keys, F.lit(True)))
    latest_first = [F.desc(name) for name in (*version_cols, "_is_stored")]
    latest_df = top_per_group(versions, key_cols, latest_first, 1)
    new_versions = latest_df.filter(~F.col("_is_stored")).select(join_keys)
    return lookup_join(
        incoming_df, new_versions, join_keys, "left_semi", nulls_match=True
    )
