"""Tests that streaming results match batch results despite late data and micro-batch replays."""

import random
from datetime import datetime
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    create_arrow_table,
    collect_multiset,
    fail_once,
    line,
    collect_tuples,
)
from tillvoice.models.sentiment import train
from tillvoice.operators.metrics import behaviour_metrics
from tillvoice.operators.purchase_lines import (
    validate_lines,
    rejected_lines,
    valid_lines,
)
from tillvoice.operators.revenue import hourly_revenue
from tillvoice.operators.review_files import latest_uploads, review_records
from tillvoice.operators.sentiment import score_by_lexicon, score_by_presence
from tillvoice.operators.sessions import merge_sessions, build_partial_sessions
from tillvoice.queries.inputs import Inputs
from tillvoice.schemas import INPUT_TABLES
from tillvoice.sources.tables import stream_table
from tillvoice.streaming.metrics import StreamingMetrics
from tillvoice.streaming.purchases import (
    CustomerSessions,
    HourlyRevenue,
    PurchaseIngest,
)
from tillvoice.streaming.reviews import ModelScoring, UploadScoring


@pytest.fixture
def inputs(spark, awkward_dir):
    return Inputs(spark, awkward_dir)


@pytest.fixture
def feed(spark, tmp_path):
    """Return a job runner that fails each input batch once after its writes to force a replay."""

    def run_job(job_factory, **batches_by_table):
        for batch_index, batches in enumerate(zip(*batches_by_table.values())):
            for name, rows in zip(batches_by_table, batches):
                (tmp_path / name).mkdir(exist_ok=True)
                table = create_arrow_table(INPUT_TABLES[name], rows)
                pq.write_table(table, tmp_path / name / f"{batch_index}.parquet")
            streams = [
                stream_table(spark, str(tmp_path / name), name)
                for name in batches_by_table
            ]
            job = job_factory(spark, str(tmp_path / "job"))
            fail_once(job, "store", after_call=True)
            with pytest.raises(StreamingQueryException, match="Interrupted"):
                job.catch_up(*streams)
            job = job_factory(spark, str(tmp_path / "job"))
            job.catch_up(*streams)
        return job

    return run_job


def generate_shuffled_batches(*table_names: str) -> dict[str, list[list]]:
    tables = generate_edge_case_tables()
    for name in table_names:
        random.Random(8).shuffle(tables[name])
    return {
        name: [tables[name][batch_index::3] for batch_index in range(3)]
        for name in table_names
    }


def test_ingest_routes_each_line_to_output_or_quarantine(feed, inputs):
    job = feed(PurchaseIngest, **generate_shuffled_batches("retail_csv"))
    validated = validate_lines(inputs.table("retail_csv"))
    assert collect_multiset(job.read()) == collect_multiset(valid_lines(validated))
    assert collect_multiset(job.quarantine.read()) == collect_multiset(
        rejected_lines(validated)
    )


def test_hourly_revenue_matches_batch(feed, inputs):
    job = feed(HourlyRevenue, **generate_shuffled_batches("user_purchase"))
    assert collect_multiset(job.read()) == collect_multiset(
        hourly_revenue(inputs.purchases)
    )
    dst_gap_hour = datetime(2022, 3, 13, 2)
    assert (dst_gap_hour,) in collect_tuples(job.read().select("hour_start"))


def test_metrics_match_batch(spark, feed, inputs):
    job = feed(
        StreamingMetrics, **generate_shuffled_batches("user_purchase", "movie_review")
    )
    assert collect_multiset(job.read()) == collect_multiset(
        behaviour_metrics(inputs.purchases, inputs.flagged_reviews)
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_metrics_with_custom_scorer_match_batch(feed, inputs):
    tables = generate_edge_case_tables()
    scorer = partial(score_by_lexicon, lexicon=inputs.table("sentiment_term"))
    single_batch = {name: [tables[name]] for name in ("user_purchase", "movie_review")}
    job = feed(partial(StreamingMetrics, scorer=scorer), **single_batch)
    assert collect_multiset(job.read()) == collect_multiset(
        behaviour_metrics(inputs.purchases, inputs.lexicon_reviews)
    )


def test_sessions_match_batch(feed, inputs):
    job = feed(CustomerSessions, **generate_shuffled_batches("user_purchase"))
    assert collect_multiset(job.read()) == collect_multiset(
        merge_sessions(build_partial_sessions(inputs.purchases))
    )


def test_late_purchase_merges_sessions_only_within_session_gap(feed):
    timestamp_batches = [
        ["01 23:30", "02 00:30", "02 01:00:01"],
        ["02 00:00"],
        [],
        ["01 23:00"],
    ]
    purchase_batches = [
        [line(at=f"2022-06-{time}") for time in batch] for batch in timestamp_batches
    ]
    assert sorted(
        collect_tuples(feed(CustomerSessions, user_purchase=purchase_batches).read())
    ) == [
        (1, datetime(2022, 6, 1, 23), datetime(2022, 6, 2, 0, 30), 4, 4),
        (1, datetime(2022, 6, 2, 1, 0, 1), datetime(2022, 6, 2, 1, 0, 1), 1, 1),
    ]


def test_running_job_compacts_while_processing_backlog(spark, inputs, tmp_path):
    inputs.purchases.repartition(5).write.parquet(str(tmp_path / "inbox"))
    backlog = stream_table(
        spark, str(tmp_path / "inbox"), "user_purchase", max_bytes_per_batch=1
    )
    job = CustomerSessions(spark, str(tmp_path / "job"))
    job.table.compact_after = 2
    query = job.start(backlog, every="0 seconds")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert job.table.superseded_folders()
    assert collect_multiset(job.read()) == collect_multiset(
        merge_sessions(build_partial_sessions(inputs.purchases))
    )


def test_upload_scoring_matches_batch(feed, inputs):
    scored = feed(UploadScoring, **generate_shuffled_batches("review_upload")).read()
    records = review_records(latest_uploads(inputs.table("review_upload")))
    assert collect_multiset(scored) == collect_multiset(
        score_by_presence(records).select(scored.columns)
    )


def test_empty_upload_clears_key_and_stale_upload_is_ignored(feed):
    batches = [
        [(upload_id, "k", datetime(2023, 1, 1), text)]
        for upload_id, text in [
            (1, "cid,review_str\n1,a"),
            (3, ""),
            (2, "cid,review_str\n2,b"),
        ]
    ]
    assert feed(UploadScoring, review_upload=batches).read().isEmpty()


def test_model_scoring_matches_batch(spark, feed, inputs, tmp_path):
    model = train(inputs.reviews, inputs.votes)
    folder = str(tmp_path / "model")
    model.save(spark, folder)
    job = feed(
        partial(ModelScoring, model_folder=folder),
        **generate_shuffled_batches("movie_review"),
    )
    assert collect_multiset(job.read()) == collect_multiset(
        model.score(inputs.reviews).drop("review_str")
    )
