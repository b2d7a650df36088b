"""Tests for rerunning, interrupting and resuming the daily refresh job."""

import logging
from dataclasses import replace
from datetime import date
from functools import partial

import pytest

from tests.support import (
    collect_multiset,
    create_df,
    line,
    create_purchases_df,
    create_reviews_df,
    collect_tuples,
)
from tillvoice.operators.sentiment import score_by_lexicon
from tillvoice.plans import publish
from tillvoice.plans.clean_zone import CleanZone
from tillvoice.plans.daily_refresh import DailyRefresh, RefreshStopped
from tillvoice.plans.review_sources import ReviewFiles, ReviewTable
from tillvoice.schemas import SENTIMENT_TERM
from tillvoice.sources.warehouse import create_scratch_namespace

PUBLISHED_TABLES = [
    publish.REVIEW_TABLE,
    publish.PURCHASE_TABLE,
    publish.METRICS_TABLE,
    publish.METRICS_VIEW,
    *publish.REPORT_VIEWS,
]
EXPECTED_METRICS = [(1, 12, 2, 4), (2, 7, 1, 1)]


@pytest.fixture
def refresh(spark, tmp_path):
    purchases = create_purchases_df(
        spark, [line(1, 3, detail='a,"b"\n\\')] * 2 + [line(2, 7), line(None)]
    )
    reviews = create_reviews_df(
        spark, ['"Fine",\r\nreally', "", " ", None], [1, 1, 2, None]
    )
    namespace = create_scratch_namespace(spark)
    return DailyRefresh(
        purchases, ReviewTable(reviews), str(tmp_path), namespace, date(2023, 1, 1)
    )


def interrupt_between_table_writes(refresh: DailyRefresh) -> None:
    with pytest.raises(RefreshStopped):
        refresh.run(stop_before=lambda step: step == "publish_purchases")


def read_metrics_view(refresh: DailyRefresh) -> list[tuple]:
    return sorted(collect_tuples(refresh.namespace.read(publish.METRICS_VIEW)))


def test_rerun_repeats_all_steps_and_is_idempotent(refresh):
    steps = refresh.run()
    first_run_tables = [
        collect_multiset(refresh.namespace.read(name)) for name in PUBLISHED_TABLES
    ]
    assert refresh.run() == steps
    assert [
        collect_multiset(refresh.namespace.read(name)) for name in PUBLISHED_TABLES
    ] == first_run_tables
    assert read_metrics_view(refresh) == EXPECTED_METRICS


def test_interrupted_run_builds_no_metrics_and_resumes_from_failed_step(
    refresh, caplog
):
    interrupt_between_table_writes(refresh)
    assert "failed at publish_purchases" in caplog.text
    assert list(filter(refresh.namespace.exists, PUBLISHED_TABLES)) == [
        publish.REVIEW_TABLE
    ]

    assert refresh.run()[0] == "publish_purchases"
    assert [refresh.namespace.read(name).count() for name in PUBLISHED_TABLES[:2]] == [
        4,
        4,
    ]
    assert read_metrics_view(refresh) == EXPECTED_METRICS


def test_failed_table_write_preserves_previous_metrics(spark, refresh):
    def failing_scorer(reviews):
        raise RuntimeError("no model")

    refresh.run()
    next_run = replace(refresh, purchases=create_purchases_df(spark, [line(2, 1)]))
    with pytest.raises(RuntimeError, match="no model"):
        replace(next_run, scorer=failing_scorer).run()
    assert read_metrics_view(refresh) == EXPECTED_METRICS

    next_run.run()
    assert read_metrics_view(refresh) == [(2, 1, 1, 1)]


def test_interrupted_run_does_not_resume_after_another_date_overwrites_raw_zone(
    spark, refresh
):
    interrupt_between_table_writes(refresh)
    next_day = replace(
        refresh, run_date=date(2023, 1, 2), purchases=create_purchases_df(spark, [])
    )
    interrupt_between_table_writes(next_day)
    assert refresh.run()[0] == "export_purchases"
    assert read_metrics_view(refresh) == EXPECTED_METRICS


def test_interrupted_run_resumes_only_with_same_scorer_and_inputs(
    spark, refresh, tmp_path
):
    def create_lexicon_refresh(weight: int | None = None) -> DailyRefresh:
        path = str(tmp_path / "word list")
        if weight:
            create_df(spark, SENTIMENT_TERM, [("really", weight)]).write.mode(
                "overwrite"
            ).parquet(path)
        return replace(
            refresh, scorer=partial(score_by_lexicon, lexicon=spark.read.parquet(path))
        )

    def get_first_pending_step(job: DailyRefresh) -> str:
        with pytest.raises(RefreshStopped) as exc_info:
            job.run(stop_before=lambda step: True)
        return str(exc_info.value).split()[2]

    interrupt_between_table_writes(create_lexicon_refresh(1))
    assert get_first_pending_step(create_lexicon_refresh()) == "publish_purchases"
    assert create_lexicon_refresh(-1).run()[0] == "export_purchases"
    assert read_metrics_view(refresh) == [(1, 12, 0, 4), (2, 7, 0, 1)]

    interrupt_between_table_writes(refresh)
    updated_refresh = replace(
        refresh, purchases=create_purchases_df(spark, [line(1)] * 4)
    )
    assert get_first_pending_step(updated_refresh) == "export_purchases"


def test_review_files_are_copied_verbatim_and_stale_files_are_excluded(
    spark, refresh, tmp_path
):
    source_dir = tmp_path / "inbox"
    raw_dir = tmp_path / "raw" / publish.REVIEW_TABLE
    source_dir.mkdir()
    # Deliberately include an invalid ID, an extra field and mixed line endings.
    source_files = {
        "a.csv": b"cid,review_str\r\nanon,x\n1,y,extra",
        "b.csv": b"cid,review_str\n2,z\n",
    }
    for name, content in source_files.items():
        (source_dir / name).write_bytes(content)
    replace(refresh, reviews=ReviewFiles(spark, str(source_dir))).run()
    assert {
        path.name: path.read_bytes() for path in raw_dir.glob("*.csv")
    } == source_files
    assert read_metrics_view(refresh) == [(1, 6, 2, 2), (2, 7, 1, 1)]

    replace(refresh, reviews=ReviewFiles(spark, str(source_dir / "b.csv"))).run()
    assert read_metrics_view(refresh) == [(2, 7, 1, 1)]


def test_snapshots_are_retained_for_each_run_date(spark, refresh):
    replace(refresh, keep_snapshots=True).run()
    purchases = create_purchases_df(spark, [line(2, 1)])
    replace(
        refresh, keep_snapshots=True, run_date=date(2023, 1, 2), purchases=purchases
    ).run()
    assert read_metrics_view(refresh) == [(2, 1, 1, 1)]
    assert sorted(collect_tuples(CleanZone(spark, refresh.root).inventory())) == [
        ("movie_review", date(2023, 1, 1), 4, 2),
        ("movie_review", date(2023, 1, 2), 4, 2),
        ("user_purchase", date(2023, 1, 1), 4, 2),
        ("user_purchase", date(2023, 1, 2), 1, 1),
    ]


def test_publishing_logs_row_count_and_five_sample_rows(spark, caplog):
    with caplog.at_level(logging.INFO, "tillvoice"):
        publish.publish_purchases(
            create_purchases_df(spark, [line()] * 9), create_scratch_namespace(spark)
        )
    assert caplog.text.count("input of user_purchase") == 5
    assert "read 9 records" in caplog.text and "published 9 rows" in caplog.text
