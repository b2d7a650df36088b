"""Parallel readers for text files of any size where parsing a line depends on preceding lines.

Each file split is first processed independently. A second pass over one summary row per split then
resolves the state carried over from preceding splits.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tillvoice.functions.csv_text import ends_in_quotes, parse_header, split_records
from tillvoice.operators.joins import lookup_join
from tillvoice.scratch import materialize

_SPLIT_KEY_COLUMNS = ["file", "split"]


def with_scan_positions(text_df: DataFrame, file_col: Column) -> DataFrame:
    """Select ``file``, ``split``, ``scan_order`` and ``line_text`` from a text scan."""
    return text_df.select(
        file_col.alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("scan_order"),
        F.col("value").alias("line_text"),
    )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``file_id`` (the URI), 1-based ``line_no`` and ``line_text``."""
    lines_df = with_scan_positions(spark.read.text(path), F.col("_metadata.file_path"))
    splits_df = lines_df.groupBy(_SPLIT_KEY_COLUMNS).count()
    splits_df = splits_df.withColumn(
        "lines_before", F.zeroifnull(F.sum("count").over(_preceding_splits_window()))
    )
    split_line_no = F.row_number().over(
        Window.partitionBy(_SPLIT_KEY_COLUMNS).orderBy("scan_order")
    )
    numbered_df = lines_df.join(splits_df, _SPLIT_KEY_COLUMNS).withColumn(
        "line_no", F.col("lines_before") + split_line_no
    )
    return numbered_df.select(F.col("file").alias("file_id"), "line_no", "line_text")


def with_quote_states(lines_df: DataFrame) -> DataFrame:
    """Add ``states`` to the output of :func:`with_scan_positions`, which must be in scan order.

    A split may start outside or inside quotes, so ``states`` has one entry for each case.
    ``ends_open`` is true if the line ends inside quotes. ``first`` is the ``scan_order`` of the
    record's first line, or -1 if the record started in an earlier split.
    """
    line = F.col("line_text")
    quote_state_udf = F.arrow_udf(
        _track_quote_states, "array<struct<ends_open: boolean, first: long>>"
    )
    # The UDF depends on preceding rows, so the optimizer must not push filters or joins below it.
    quote_state_udf = quote_state_udf.asNondeterministic()
    transitions = ends_in_quotes(line, starts_inside=False), ends_in_quotes(
        line, starts_inside=True
    )
    return lines_df.withColumn(
        "states",
        quote_state_udf(F.xxhash64(*_SPLIT_KEY_COLUMNS), "scan_order", *transitions),
    )


def reassemble_records(lines_df: DataFrame) -> DataFrame:
    """Reassemble the output of :func:`with_quote_states` into ``file``, ``header`` and ``record``.

    ``record`` is null for header rows. The lines are materialized once to keep split boundaries
    stable. Only lines belonging to multiline records are shuffled.
    """
    lines_df = materialize(lines_df, "csv-lines")
    lines_df = lookup_join(
        lines_df,
        materialize(_resolve_split_start_states(lines_df), "csv-splits"),
        _SPLIT_KEY_COLUMNS,
    )
    state = F.col("states")[F.col("starts_inside").cast("int")]
    lines_df = lines_df.withColumn(
        "place", F.coalesce(_record_start(state), "carried_start")
    )

    is_single_line = (state["first"] == F.col("scan_order")) & ~state["ends_open"]
    sorted_lines = F.sort_array(
        F.collect_list(F.struct("split", "scan_order", "line_text"))
    )
    multiline_groups = lines_df.filter(~is_single_line).groupBy("file", "place")
    multiline_df = multiline_groups.agg(F.array_join(sorted_lines["line_text"], "\n"))
    text_df = (
        lines_df.filter(is_single_line)
        .select("file", "place", "line_text")
        .union(multiline_df)
    )
    exploded_records = F.posexplode(split_records(F.col("line_text"))).alias(
        "part", "record"
    )
    records_df = text_df.select("file", "place", exploded_records).withColumn(
        "place", F.struct("place", "part")
    )

    first_record = F.min(F.struct("place", "record"))
    headers_df = records_df.groupBy("file").agg(
        first_record["place"].alias("header_place"),
        parse_header(first_record["record"]).alias("header"),
    )
    with_headers_df = lookup_join(
        records_df, materialize(headers_df, "csv-headers"), ["file"]
    )
    data_record = F.when(F.col("place") != F.col("header_place"), F.col("record"))
    return with_headers_df.select("file", "header", data_record.alias("record"))


def _resolve_split_start_states(lines_df: DataFrame) -> DataFrame:
    """Determine whether each split starts inside quotes and where any continued record began."""
    splits_df = lines_df.groupBy(_SPLIT_KEY_COLUMNS).agg(
        F.max_by("states", "scan_order").alias("last")
    )
    transitions = F.collect_list("last.ends_open").over(_preceding_splits_window())
    starts_inside = F.aggregate(
        transitions, F.lit(False), lambda acc, transition: transition[acc.cast("int")]
    )
    last_start = _record_start(F.col("last")[F.col("starts_inside").cast("int")])
    carried_start = (
        F.max(last_start).over(_preceding_splits_window()).alias("carried_start")
    )
    splits_df = splits_df.withColumn("starts_inside", starts_inside)
    return splits_df.select(*_SPLIT_KEY_COLUMNS, "starts_inside", carried_start)


def _record_start(state: Column) -> Column:
    return F.when(state["first"] >= 0, F.struct("split", state["first"].alias("first")))


def _preceding_splits_window() -> WindowSpec:
    return (
        Window.partitionBy("file")
        .orderBy("split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _track_quote_states(
    batches: Iterator[tuple[pa.Array, pa.Array, pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    """Track the quote state through each split for both possible initial states.

    Instead of the line text, Python receives two flags per line: whether it ends inside quotes
    when starting outside them, and when starting inside them.
    """
    current_split, prev_states = None, []
    for batch in batches:
        split_ids, scan_order, *transitions = (
            column.to_numpy(zero_copy_only=False) for column in batch
        )
        for indices in np.split(
            np.arange(len(split_ids)),
            np.flatnonzero(split_ids[1:] != split_ids[:-1]) + 1,
        ):
            if split_ids[indices[0]] != current_split:
                current_split, prev_states = split_ids[indices[0]], [
                    (False, -1),
                    (True, -1),
                ]
            cases = [
                _propagate_quote_state(
                    scan_order[indices],
                    transitions[0][indices],
                    transitions[1][indices],
                    *state
                )
                for state in prev_states
            ]
            prev_states = [
                (ends_open[-1], record_starts[-1]) for ends_open, record_starts in cases
            ]
            columns = [np.column_stack(pair).ravel() for pair in zip(*cases)]
            states = pa.StructArray.from_arrays(columns, ["ends_open", "first"])
            yield pa.ListArray.from_arrays(
                np.arange(0, len(states) + 1, 2, np.int32), states
            )


def _propagate_quote_state(
    scan_order: np.ndarray,
    open_if_outside: np.ndarray,
    open_if_inside: np.ndarray,
    starts_inside: bool,
    record_start: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return whether each line ends inside quotes and the position where its record starts.

    Each line preserves, toggles or resets the quote state, so the state follows from the last
    reset and the parity of the toggles since then.
    """
    toggle_parity = np.logical_xor.accumulate(open_if_outside & ~open_if_inside)
    last_reset = np.maximum.accumulate(
        np.where(open_if_outside == open_if_inside, np.arange(len(scan_order)), -1)
    )
    ends_open = toggle_parity ^ np.where(
        last_reset < 0, starts_inside, (open_if_outside ^ toggle_parity)[last_reset]
    )
    starts_open = np.append(starts_inside, ends_open[:-1])
    return ends_open, np.maximum.accumulate(
        np.where(starts_open, record_start, scan_order)
    )
