"""Load purchase CSV lines into a typed table, rejecting invalid data per file or per line."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillvoice.operators.joins import lookup_join
from tillvoice.operators.purchase_lines import (
    validate_lines,
    failed_files,
    rejected_lines,
    valid_lines,
)
from tillvoice.scratch import materialize
from tillvoice.sizing import ensure_min_parallelism
from tillvoice.sources.warehouse import Namespace

LOADED_TABLE = "loaded_purchase"
FAILED_FILES_TABLE = "failed_purchase_file"
QUARANTINE_TABLE = "quarantined_purchase_line"

log = logging.getLogger(__name__)


def load_whole_files(lines: DataFrame, namespace: Namespace) -> None:
    """Load only the files whose lines are all valid, and record the other files as failed."""
    validated = _materialize_validated_lines(lines)
    namespace.overwrite(FAILED_FILES_TABLE, failed_files(validated))
    failed = namespace.read(FAILED_FILES_TABLE)
    accepted = lookup_join(
        valid_lines(validated), failed.select("file_id"), ["file_id"], "left_anti"
    )
    namespace.overwrite(LOADED_TABLE, accepted)
    _warn_if_not_empty(namespace, FAILED_FILES_TABLE, "files failed")


def load_valid_lines(lines: DataFrame, namespace: Namespace) -> None:
    """Load valid lines and quarantine invalid data lines with their rejection reason."""
    validated = _materialize_validated_lines(lines)
    namespace.overwrite(LOADED_TABLE, valid_lines(validated))
    namespace.overwrite(QUARANTINE_TABLE, rejected_lines(validated))
    _warn_if_not_empty(namespace, QUARANTINE_TABLE, "lines were quarantined")


def _materialize_validated_lines(lines: DataFrame) -> DataFrame:
    """Validate and materialize the lines once, so both outputs derive from the same input."""
    validated = validate_lines(ensure_min_parallelism(lines))
    text_if_invalid = F.when(F.col("reason").isNotNull(), F.col("line_text"))
    return materialize(
        validated.withColumn("line_text", text_if_invalid), "checked-lines"
    )


def _warn_if_not_empty(namespace: Namespace, table: str, message: str) -> None:
    if count := namespace.read(table).count():
        log.warning("%d %s; see %s", count, message, namespace.qualified(table))
