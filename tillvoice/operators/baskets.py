"""Exact product co-occurrence counts for baskets of any size.

A basket is the set of products sold on one invoice. Instead of exploding baskets into a row per
pair, the co-occurrence matrix is block-partitioned: products are indexed and assigned round-robin
to buckets (*lanes*), and each pair of lanes forms a block (*cell*). A cell receives pre-aggregated
pair counts from ordinary baskets, packed into arrays, and only the product lists from bulk baskets.
It therefore has every co-occurrence for its pairs, so one task can count them and keep only the
required results (see ``cooccurrence``). The lane count is chosen to bound the cell size, which also
mitigates skew by spreading very large baskets and best sellers' pairs across many tasks.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillvoice.functions.money import is_sale
from tillvoice.operators.cooccurrence import PACKED_PAIRS, packed_pairs
from tillvoice.operators.joins import lookup_join
from tillvoice.operators.ranking import Ranked, with_offset
from tillvoice.scratch import materialize
from tillvoice.sizing import estimate_num_partitions

# Approximate number of products per tile, and of pairs or products per cell.
TILE_SIZE = 512
CELL_SIZE = 2_000_000


def ordered_pairs(df: DataFrame, codes_col: str, *keep_cols: str) -> DataFrame:
    """Pair each ``stock_code`` in a bounded, sorted array with every later ``other_code``."""
    exploded = df.select(
        *keep_cols, codes_col, F.posexplode(codes_col).alias("_at", "stock_code")
    )
    later_codes = F.slice(codes_col, F.col("_at") + 2, F.size(codes_col))
    return exploded.select(
        *keep_cols, "stock_code", F.explode(later_codes).alias("other_code")
    )


def index_products(products: DataFrame) -> Ranked:
    """Materialize distinct products with a zero-based index, ``number``, by ``stock_code``."""
    indexed, total = with_offset(products, ["stock_code"])
    indexed = indexed.withColumn("number", F.col("offset").cast("int")).drop("offset")
    return Ranked(materialize(indexed, "product-numbers"), total)


@dataclass(frozen=True)
class Baskets:
    """Baskets from a purchase table, materialized once for reuse across analyses.

    ``tiles`` has ``invoice_number``, ``tile``, ``is_bulk`` and sorted ``codes``. An ordinary basket
    fits in one chunk (*tile*), while a *bulk* basket is split into several. ``products`` has each
    ``stock_code`` and its basket count, ``baskets``. These counts sum to ``num_items``.
    """

    tiles: DataFrame
    products: DataFrame
    count: int
    lanes: int
    num_products: int
    num_items: int

    @classmethod
    def of(
        cls,
        purchases: DataFrame,
        tile_size: int = TILE_SIZE,
        cell_size: int = CELL_SIZE,
    ) -> Baskets:
        """Group sales into baskets. The size parameters affect only partitioning, not results."""
        line_items = (
            purchases.filter(is_sale()).select("invoice_number", "stock_code").dropna()
        )
        bulk_baskets = materialize(
            _find_bulk_baskets(line_items, tile_size), "bulk-baskets"
        )
        tiles = materialize(_build_tiles(line_items, bulk_baskets), "basket-tiles")
        items = tiles.select(F.explode("codes").alias("stock_code"))
        products = materialize(
            items.groupBy("stock_code").agg(F.count("*").alias("baskets"))
        )

        size = F.size("codes").cast("long")
        is_bulk = F.col("is_bulk")
        num_baskets, num_items, num_ordinary_pairs, num_bulk_items = tiles.agg(
            F.count_if(~is_bulk)
            + F.count_distinct(F.when(is_bulk, F.col("invoice_number"))),
            F.zeroifnull(F.sum(size)),
            F.zeroifnull(F.sum(F.when(~is_bulk, size * (size - 1) / 2))),
            F.zeroifnull(F.sum(F.when(is_bulk, size))),
        ).first()
        num_products = products.count()
        parallelism = purchases.sparkSession.sparkContext.defaultParallelism
        num_cells = max(parallelism, num_ordinary_pairs / cell_size)
        num_lanes = math.ceil(
            max(
                math.sqrt(2 * num_cells),
                2 * max(num_bulk_items, num_products) / cell_size,
            )
        )
        return cls(tiles, products, num_baskets, num_lanes, num_products, num_items)

    def per_cell(
        self,
        func: Callable[[pa.Table], pa.Table],
        schema: str,
        thresholds: DataFrame | None = None,
    ) -> DataFrame:
        """Apply a function from the ``cooccurrence`` module to each cell.

        ``thresholds`` maps each ``stock_code`` to a minimum co-occurrence count, ``need``. Products
        missing from it are filtered out before baskets are partitioned into cells.
        """
        thresholds = (
            self.products.withColumn("need", F.lit(0))
            if thresholds is None
            else thresholds
        )
        products = index_products(thresholds.select("stock_code", "need")).rows
        cell_rows = self._to_cells(products.withColumn("lane", self._lane())).drop(
            "lane"
        )
        for basket_rows in (self._ordinary_parts(products), self._bulk_parts(products)):
            cell_rows = cell_rows.unionByName(basket_rows, allowMissingColumns=True)
        low, high = F.col("low"), F.col("high")
        cell_id = (F.shiftright(high * (high + 1), 1) + low).cast("int")
        cell_rows = cell_rows.withColumns({"cell": cell_id, "on_diagonal": low == high})
        cells = cell_rows.repartitionById(
            self.lanes * (self.lanes + 1) // 2, "cell"
        ).groupBy("cell")
        return cells.applyInArrow(func, schema)

    def with_basket_counts(self, pairs: DataFrame) -> DataFrame:
        """Add the basket count of each product in a pair, as ``baskets`` and ``other_baskets``."""
        for counts in (
            self.products,
            self.products.toDF("other_code", "other_baskets"),
        ):
            pairs = lookup_join(pairs, counts, counts.columns[:1])
        return pairs

    def _lane(self) -> Column:
        return F.col("number") % self.lanes

    def _to_cells(self, df: DataFrame) -> DataFrame:
        """Replicate each row to every cell (``low``, ``high``) that includes its ``lane``."""
        replicated = df.withColumn(
            "partner", F.explode(F.sequence(F.lit(0), F.lit(self.lanes - 1)))
        )
        cell_cols = {
            "low": F.least("lane", "partner"),
            "high": F.greatest("lane", "partner"),
        }
        return replicated.withColumns(cell_cols).drop("partner")

    def _numbers(
        self, tiles: DataFrame, products: DataFrame, *group_cols: str
    ) -> DataFrame:
        """Collect product indices as ``numbers`` by ``group_cols``, which may include ``lane``."""
        num_partitions = estimate_num_partitions(tiles.sparkSession, self.num_items)
        items = tiles.select("invoice_number", F.explode("codes").alias("stock_code"))
        items = lookup_join(
            items,
            products["stock_code", "number"],
            ["stock_code"],
            partitions=num_partitions,
        )
        grouped = (
            items.withColumn("lane", self._lane())
            .repartition(num_partitions, *group_cols)
            .groupBy(*group_cols)
        )
        return grouped.agg(F.collect_list("number").alias("numbers"))

    def _ordinary_parts(self, products: DataFrame) -> DataFrame:
        """Pre-aggregate ordinary baskets' pairs to reduce shuffle size for frequent pairs."""
        baskets = self._numbers(
            self.tiles.filter("NOT is_bulk"), products, "invoice_number"
        )
        pack_pairs = partial(packed_pairs, lanes=self.lanes)
        pairs = baskets.select("numbers").mapInArrow(pack_pairs, PACKED_PAIRS)
        return pairs.withColumn("is_bulk", F.lit(False))

    def _bulk_parts(self, products: DataFrame) -> DataFrame:
        """Split bulk baskets by lane and replicate each part to that lane's cells for pairing."""
        lane_items = self._numbers(
            self.tiles.filter("is_bulk"), products, "invoice_number", "lane"
        )
        is_left = F.col("lane") == F.col("low")
        return self._to_cells(lane_items).select(
            "low",
            "high",
            "invoice_number",
            F.when(is_left, F.col("numbers")).otherwise(F.array()).alias("left"),
            F.when(~is_left, F.col("numbers")).otherwise(F.array()).alias("right"),
            F.lit(True).alias("is_bulk"),
        )


def _find_bulk_baskets(line_items: DataFrame, tile_size: int) -> DataFrame:
    """Find invoices that need multiple tiles, using approximate counts to avoid a large shuffle."""
    approx_size = F.approx_count_distinct("stock_code", rsd=0.15)
    tile_counts = line_items.groupBy("invoice_number").agg(
        F.ceil(approx_size / tile_size).alias("num_tiles")
    )
    return tile_counts.filter(F.col("num_tiles") > 1)


def _build_tiles(line_items: DataFrame, bulk_baskets: DataFrame) -> DataFrame:
    tile_id = F.pmod(F.xxhash64("stock_code"), F.coalesce("num_tiles", F.lit(1)))
    num_partitions = estimate_num_partitions(
        line_items.sparkSession, line_items.count()
    )
    return (
        lookup_join(
            line_items,
            bulk_baskets,
            ["invoice_number"],
            "left",
            partitions=num_partitions,
        )
        .withColumns({"tile": tile_id, "is_bulk": F.col("num_tiles").isNotNull()})
        .repartition(num_partitions, "invoice_number", "tile")
        .groupBy("invoice_number", "tile", "is_bulk")
        .agg(F.sort_array(F.collect_set("stock_code")).alias("codes"))
    )
