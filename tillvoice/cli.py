"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

import logging
from argparse import ArgumentParser, ArgumentTypeError
from argparse import Namespace as Options
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillvoice import queries
from tillvoice.models import sentiment
from tillvoice.operators.profiling import with_inferred_types
from tillvoice.operators.sentiment import (
    Scorer,
    score_by_features,
    score_by_lexicon,
    score_by_presence,
)
from tillvoice.plans import extract, publish, purchase_load
from tillvoice.plans.backfill import backfill_metrics
from tillvoice.plans.buyer_sketches import BuyerSketchStore
from tillvoice.plans.clean_zone import CleanZone
from tillvoice.plans.daily_refresh import DailyRefresh
from tillvoice.plans.delivery_merge import merge_deliveries
from tillvoice.plans.erasure import erase_customers
from tillvoice.plans.file_refresh import refresh_from_files
from tillvoice.plans.review_sources import ReviewFiles
from tillvoice.plans.star_schema import build_star_schema
from tillvoice.schemas import BEHAVIOUR_METRICS
from tillvoice.session import build_session
from tillvoice.sources.database import Connection
from tillvoice.sources.raw_csv import CsvFiles
from tillvoice.sources.raw_zone import RawZone
from tillvoice.sources.snapshots import DatePartitionedDataset
from tillvoice.sources.tables import stream_table
from tillvoice.sources.text_files import read_numbered_lines
from tillvoice.sources.warehouse import Connector, Namespace
from tillvoice.streaming.metrics import StreamingMetrics
from tillvoice.streaming.purchases import (
    CustomerSessions,
    HourlyRevenue,
    PurchaseIngest,
)
from tillvoice.streaming.reviews import ModelScoring, UploadScoring

# Spark settings with these prefixes go to JDBC or the connector, keeping passwords out of argv.
JDBC_SETTING_PREFIX = "spark.tillvoice.jdbc."
CONNECTOR_SETTING_PREFIX = "spark.tillvoice.connector."

# Maps each streaming job name to its class and input tables.
_STREAMING_JOBS = {
    "purchase-ingest": (PurchaseIngest, ["retail_csv"]),
    "hourly-revenue": (HourlyRevenue, ["user_purchase"]),
    "customer-visits": (CustomerSessions, ["user_purchase"]),
    "upload-scoring": (UploadScoring, ["review_upload"]),
    "model-scoring": (ModelScoring, ["movie_review"]),
    "behaviour-metrics": (StreamingMetrics, ["user_purchase", "movie_review"]),
}


def main() -> None:
    """Run the command in ``sys.argv``, exiting with a non-zero status on failure."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillvoice").setLevel(logging.INFO)
    run()


def run(argv: Sequence[str] | None = None, spark: SparkSession | None = None):
    """Run one command and return the job's result. Arguments are validated before Spark starts."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "stream" and (options.job == "model-scoring") != bool(
        options.model
    ):
        parser.error("--model goes with the model-scoring stream, and only with it")
    return options.handler(spark or build_session(options.command), options)


def _load_purchases(spark: SparkSession, options: Options) -> None:
    """Load purchase CSV files into a typed table; one bad line fails its file."""
    load = (
        purchase_load.load_valid_lines
        if options.quarantine
        else purchase_load.load_whole_files
    )
    load(read_numbered_lines(spark, options.input), _create_namespace(spark, options))


def _extract_purchases(spark: SparkSession, options: Options) -> None:
    """Extract the purchase table of a database as raw CSV."""
    extract.extract_purchases(
        spark, _create_connection(spark, options), options.table, options.output
    )


def _land_uploads(spark: SparkSession, options: Options) -> None:
    """Store the latest upload for each key in the raw zone."""
    raw_zone = RawZone(spark, options.output)
    if options.plain_files:
        raw_zone.land_files(options.input)
    else:
        raw_zone.land(spark.read.parquet(options.input))


def _publish_csv(spark: SparkSession, options: Options) -> None:
    """Publish CSV files that have no declared schema, with types inferred from all their values."""
    df = with_inferred_types(CsvFiles.open(spark, options.input).untyped())
    _create_namespace(spark, options).overwrite(options.table, df)


def _process_inputs(
    spark: SparkSession, options: Options
) -> list[publish.PublishResult]:
    """Score the raw reviews and publish them along with the raw purchases."""
    return publish.process_inputs(
        options.review_input,
        options.purchase_input,
        _create_namespace(spark, options),
        options.run_id,
    )


def _publish_external(
    spark: SparkSession, options: Options
) -> list[publish.PublishResult]:
    """Like process-inputs, but to an outside warehouse through a Spark connector."""
    shared_options = _get_settings(spark, CONNECTOR_SETTING_PREFIX) | dict(
        options.option
    )
    table_options = {
        publish.REVIEW_TABLE: dict(options.review_option),
        publish.PURCHASE_TABLE: dict(options.purchase_option),
    }
    target = Connector(spark, options.connector, shared_options, table_options)
    return publish.process_inputs(
        options.review_input, options.purchase_input, target, options.run_id
    )


def _daily_refresh(spark: SparkSession, options: Options) -> list[str]:
    """Run or resume the whole daily job."""
    if options.jdbc_url:
        purchases = extract.source_purchases(
            spark, _create_connection(spark, options), options.table
        )
    else:
        purchases = spark.read.parquet(options.purchases)
    refresh = DailyRefresh(
        purchases,
        ReviewFiles(spark, options.review_input),
        options.root,
        _create_namespace(spark, options),
        options.run_date,
        _get_scorer(spark, options),
        options.keep_snapshots,
        options.jdbc_url,
    )
    return refresh.run(resume=not options.from_scratch)


def _file_refresh(spark: SparkSession, options: Options) -> DataFrame:
    """Run the daily job from raw purchase and review files, and write a manifest."""
    lines = read_numbered_lines(spark, options.purchase_input)
    reviews = ReviewFiles(spark, options.review_input)
    namespace = _create_namespace(spark, options)
    return refresh_from_files(lines, reviews, options.root, namespace, options.run_date)


def _build_reports(spark: SparkSession, options: Options) -> None:
    """Build the metrics and their four views from the published tables."""
    publish.build_reports(_create_namespace(spark, options))


def _build_star_schema(spark: SparkSession, options: Options) -> None:
    """Build a sales fact table with product and customer dimensions from the published tables."""
    namespace = _create_namespace(spark, options)
    purchases, reviews = map(
        namespace.read, (publish.PURCHASE_TABLE, publish.REVIEW_TABLE)
    )
    build_star_schema(purchases, reviews, namespace)


def _merge_deliveries(spark: SparkSession, options: Options) -> None:
    """Merge deliveries into the published purchases, metrics and reports."""
    deliveries = spark.read.parquet(options.input)
    merge_deliveries(
        deliveries, options.store, _create_namespace(spark, options), options.compact
    )


def _erase_customers(spark: SparkSession, options: Options) -> None:
    """Erase customers from the published tables and snapshots, and append an audit log."""
    snapshots = {}
    if options.root:
        clean_zone = CleanZone(spark, options.root)
        snapshots |= {
            "clean purchases": clean_zone.purchases,
            "clean reviews": clean_zone.reviews,
        }
    if options.history:
        snapshots["metrics history"] = DatePartitionedDataset(
            spark, options.history, BEHAVIOUR_METRICS
        )
    customers = spark.read.parquet(options.customers)
    audit_log = erase_customers(customers, _create_namespace(spark, options), snapshots)
    audit_log.write.mode("append").parquet(options.output)


def _sketch_buyers(spark: SparkSession, options: Options) -> None:
    """Store one buyer sketch per day, and show distinct buyer counts by month and overall."""
    sketches = BuyerSketchStore(spark, options.output)
    sketches.update(spark.read.parquet(options.purchases), options.days)
    sketches.active_customers().filter("grain != 'day'").orderBy("period_start").show(
        240
    )


def _backfill(spark: SparkSession, options: Options) -> None:
    """Backfill metric snapshots as of past run dates."""
    namespace = _create_namespace(spark, options)
    backfill_metrics(
        namespace.read(publish.PURCHASE_TABLE),
        namespace.read(publish.REVIEW_TABLE),
        options.run_dates,
        DatePartitionedDataset(spark, options.output, BEHAVIOUR_METRICS),
    )


def _train_sentiment(spark: SparkSession, options: Options) -> None:
    """Train a sentiment model on annotator votes and save it."""
    reviews = spark.read.parquet(options.reviews)
    votes = spark.read.parquet(options.votes)
    sentiment.train(reviews, votes).save(spark, options.output)


def _run_stream(spark: SparkSession, options: Options) -> None:
    """Run a streaming job on incoming Parquet files."""
    job_class, tables = _STREAMING_JOBS[options.job]
    extra_args = [options.model] if options.model else []
    streams = [stream_table(spark, f"{options.inbox}/{name}", name) for name in tables]
    job = job_class(spark, options.output, *extra_args)
    job.start(*streams, every=options.every).awaitTermination()


def _run_query(spark: SparkSession, options: Options) -> None:
    """Run a predefined query on a directory of input tables."""
    result = queries.catalog()[options.name](spark, options.data_dir)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=60)


def _create_namespace(spark: SparkSession, options: Options) -> Namespace:
    writer_config = options.table_format, dict(options.option)
    return Namespace(spark, options.catalog, options.database, *writer_config).create()


def _create_connection(spark: SparkSession, options: Options) -> Connection:
    return Connection(
        options.jdbc_url, _get_settings(spark, JDBC_SETTING_PREFIX), options.readers
    )


def _get_settings(spark: SparkSession, prefix: str) -> dict[str, str]:
    settings = spark.conf.getAll.items()
    return {
        name.removeprefix(prefix): value
        for name, value in settings
        if name.startswith(prefix)
    }


def _get_scorer(spark: SparkSession, options: Options) -> Scorer:
    if options.model:
        return sentiment.SentimentModel.load(spark, options.model).score
    if options.lexicon:
        return partial(score_by_lexicon, lexicon=spark.read.parquet(options.lexicon))
    return score_by_presence if options.skip_features else score_by_features


def _require_non_empty(text: str) -> str:
    """Reject blank arguments, such as those produced by an unset scheduler template variable."""
    if not text.strip():
        raise ArgumentTypeError("must not be empty")
    return text


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not (name and separator):
        raise ArgumentTypeError("must be NAME=VALUE")
    return name, value


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tillvoice", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    target_args = {
        "catalog": "catalog of the tables",
        "database": "database of the tables",
    }

    input_args = {
        "review_input": "review CSV files",
        "purchase_input": "purchase CSV files",
    }

    def add_writer_option(sub: ArgumentParser, flag: str, text: str) -> None:
        repeatable = {"action": "append", "default": [], "metavar": "NAME=VALUE"}
        sub.add_argument(
            flag, type=_parse_key_value, help=f"{text}; may be repeated", **repeatable
        )

    def add_command(
        name: str, handler: Callable, **required_args: str
    ) -> ArgumentParser:
        sub = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        sub.set_defaults(handler=handler)
        for option, text in required_args.items():
            flag = "--" + option.replace("_", "-")
            sub.add_argument(flag, required=True, type=_require_non_empty, help=text)
        if "catalog" in required_args:
            sub.add_argument(
                "--table-format", default="parquet", help="format of written tables"
            )
            add_writer_option(sub, "--option", "option for the writer of the tables")
        return sub

    def add_database_options(sub: ArgumentParser) -> None:
        sub.add_argument(
            "--table", default=extract.SOURCE_TABLE, help="table in the database"
        )
        sub.add_argument(
            "--readers", type=int, default=8, help="slices to read in parallel"
        )

    sub = add_command(
        "load-purchases", _load_purchases, input="purchase CSV files", **target_args
    )
    sub.add_argument(
        "--quarantine", action="store_true", help="set bad lines aside, load the rest"
    )

    add_database_options(
        add_command(
            "extract-purchases",
            _extract_purchases,
            jdbc_url="source",
            output="CSV folder",
        )
    )
    sub = add_command(
        "land-uploads", _land_uploads, input="Parquet uploads", output="raw folder"
    )
    sub.add_argument(
        "--plain-files", action="store_true", help="land the input's files themselves"
    )

    add_command(
        "publish-csv",
        _publish_csv,
        input="CSV files",
        **target_args,
        table="table to replace",
    )
    run_id_arg = {"run_id": "label of the run in the log"}
    add_command(
        "process-inputs", _process_inputs, **input_args, **target_args, **run_id_arg
    )
    sub = add_command(
        "publish-outside",
        _publish_external,
        **input_args,
        connector="format",
        **run_id_arg,
    )
    add_writer_option(sub, "--option", "option for both tables")
    add_writer_option(sub, "--review-option", "option that says where the reviews go")
    add_writer_option(
        sub, "--purchase-option", "option that says where the purchases go"
    )
    add_command("build-reports", _build_reports, **target_args)
    add_command("build-star-schema", _build_star_schema, **target_args)

    sub = add_command(
        "file-refresh", _file_refresh, **input_args, root="zones", **target_args
    )
    sub.add_argument("--run-date", required=True, type=date.fromisoformat)

    sub = add_command(
        "daily-refresh",
        _daily_refresh,
        review_input="review CSV files",
        root="zones",
        **target_args,
    )
    sub.add_argument("--run-date", required=True, type=date.fromisoformat)
    source_group = sub.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--jdbc-url", help="database that holds the purchases")
    source_group.add_argument("--purchases", help="Parquet purchases")
    add_database_options(sub)
    scorer_group = sub.add_mutually_exclusive_group()
    scorer_group.add_argument("--model", help="score with this saved sentiment model")
    scorer_group.add_argument("--lexicon", help="score with this Parquet word list")
    scorer_group.add_argument(
        "--skip-features", action="store_true", help="same flags, without TF-IDF"
    )
    sub.add_argument(
        "--keep-snapshots", action="store_true", help="also fill the clean zone"
    )
    sub.add_argument(
        "--from-scratch", action="store_true", help="do not resume a stopped run"
    )

    sub = add_command(
        "merge-deliveries",
        _merge_deliveries,
        input="Parquet deliveries",
        store="folder",
        **target_args,
    )
    sub.add_argument(
        "--compact", action="store_true", help="fold the changes into new snapshots"
    )

    sub = add_command(
        "erase-customers",
        _erase_customers,
        customers="Parquet ids",
        output="accounts",
        **target_args,
    )
    sub.add_argument(
        "--root", help="zones of the daily job, to erase from its snapshots too"
    )
    sub.add_argument(
        "--history", help="folder of backfilled metrics, to erase from them too"
    )

    sub = add_command(
        "sketch-buyers", _sketch_buyers, purchases="Parquet purchases", output="folder"
    )
    sub.add_argument(
        "days", nargs="*", type=date.fromisoformat, help="by default, all days"
    )

    sub = add_command(
        "backfill", _backfill, output="folder of the snapshots", **target_args
    )
    sub.add_argument(
        "run_dates", nargs="+", type=date.fromisoformat, metavar="RUN_DATE"
    )
    add_command(
        "train-sentiment",
        _train_sentiment,
        reviews="Parquet reviews",
        votes="Parquet hand votes",
        output="model folder",
    )

    sub = add_command(
        "stream", _run_stream, inbox="has a folder per input table", output="job folder"
    )
    sub.add_argument("job", choices=_STREAMING_JOBS)
    sub.add_argument("--model", help="saved sentiment model, for model-scoring")
    sub.add_argument(
        "--every", help="interval such as '5 minutes'; without it, catch up and stop"
    )

    sub = add_command("query", _run_query, data_dir="folder of the input tables")
    sub.add_argument(
        "name", choices=queries.catalog(), metavar="NAME", help="one of %(choices)s"
    )
    sub.add_argument(
        "--output", help="new Parquet folder; without it, the first rows are shown"
    )
    return parser
