"""Daily job that lands raw files and publishes tables, metrics and reports in one application."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from itertools import takewhile

from pyspark.sql import DataFrame

from tillvoice.concurrency import run_concurrently
from tillvoice.operators.sentiment import Scorer, score_by_features
from tillvoice.plans import publish
from tillvoice.plans.clean_zone import CleanZone
from tillvoice.plans.review_sources import ReviewSource
from tillvoice.plans.run_identity import fingerprint
from tillvoice.schemas import USER_PURCHASE
from tillvoice.sizing import ensure_min_parallelism
from tillvoice.sources.files import Location, StateFile
from tillvoice.sources.raw_csv import CsvFiles, write_csv
from tillvoice.sources.warehouse import Namespace

log = logging.getLogger(__name__)


class RefreshStopped(RuntimeError):
    """Raised when the caller stops the refresh before one of its steps."""


@dataclass(frozen=True)
class DailyRefresh:
    """Refresh job for one run date. Raw files, snapshots and progress are stored under ``root``.

    Every step fully overwrites its output and completes before its downstream steps start, so
    metrics are never built from a mix of fresh and stale tables. An incomplete run is resumed if
    the date, target, inputs and scorer match; otherwise the run starts from the sources.
    ``source_name``, such as a database URL, distinguishes inputs that would otherwise have the
    same fingerprint.
    """

    purchases: DataFrame
    reviews: ReviewSource
    root: str
    namespace: Namespace
    run_date: date
    scorer: Scorer = score_by_features
    keep_snapshots: bool = False
    source_name: str | None = None

    @property
    def raw_purchases(self) -> str:
        return f"{self.root}/raw/{publish.PURCHASE_TABLE}"

    @property
    def raw_reviews(self) -> str:
        return f"{self.root}/raw/{publish.REVIEW_TABLE}"

    def run(
        self,
        stop_before: Callable[[str], bool] = lambda step: False,
        resume: bool = True,
    ) -> list[str]:
        """Run the pending steps and return their names.

        ``stop_before`` is called with each step's name, so a deadline can stop the run between
        writes. Pass ``resume=False`` to rerun every step, e.g. after repairing a database.
        """
        spark = self.namespace.spark
        run_fingerprint = self._identity()
        progress = StateFile(Location(spark.sparkContext, f"{self.root}/progress"))
        completed = progress.read().get(run_fingerprint, []) if resume else []
        num_skipped = len(completed)
        for phase in self._phases():
            while pending := [name for name in phase if name not in completed]:
                progress.write({run_fingerprint: completed})
                runnable = list(takewhile(lambda name: not stop_before(name), pending))
                step_names = " and ".join(runnable or pending)
                try:
                    if not runnable:
                        raise RefreshStopped(f"stopped before {step_names}")
                    log.info("refresh of %s: %s", self.run_date, step_names)
                    run_concurrently(spark, [phase[name] for name in runnable])
                except Exception as exc:
                    log.error(
                        "refresh of %s failed at %s: %s", self.run_date, step_names, exc
                    )
                    raise
                completed += runnable
        progress.write({})
        return completed[num_skipped:]

    def _phases(self) -> list[dict[str, Callable[[], object]]]:
        """Return each phase's steps by name. A phase's steps run concurrently unless stopped."""
        phases = [
            {
                "export_purchases": self._export_purchases,
                "land_reviews": lambda: self.reviews.land(self.raw_reviews),
            },
            {
                "publish_reviews": self._publish_reviews,
                "publish_purchases": self._publish_purchases,
            },
            {"build_metrics": lambda: publish.build_metrics(self.namespace)},
            {"publish_views": lambda: publish.publish_views(self.namespace)},
        ]
        return (
            phases + [{"write_snapshots": self._write_snapshots}] * self.keep_snapshots
        )

    def _export_purchases(self) -> None:
        write_csv(
            ensure_min_parallelism(self.purchases.select(USER_PURCHASE.names)),
            self.raw_purchases,
        )

    def _publish_reviews(self) -> None:
        publish.publish_reviews(
            self.reviews.landed(self.raw_reviews), self.namespace, self.scorer
        )

    def _publish_purchases(self) -> None:
        csv_files = CsvFiles.open(self.namespace.spark, self.raw_purchases)
        publish.publish_purchases(csv_files, self.namespace)

    def _write_snapshots(self) -> None:
        published_dfs = map(
            self.namespace.read, (publish.PURCHASE_TABLE, publish.REVIEW_TABLE)
        )
        CleanZone(self.namespace.spark, self.root).replace_run(
            *published_dfs, self.run_date
        )

    def _identity(self) -> str:
        target = self.namespace
        return fingerprint(
            self.run_date,
            [
                target.catalog,
                target.database,
                target.table_format,
                dict(target.write_options),
            ],
            [self.source_name, self.purchases, self.reviews.version()],
            self.scorer,
        )
