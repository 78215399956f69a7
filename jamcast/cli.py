"""Command-line interface: ``python -m jamcast <command>``."""

import argparse
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from jamcast.functions.clock import minute_from_text
from jamcast.functions.zones import UTC_ZONE, known_zone, parse_local_minute
from jamcast.jobs import archive, cycle, prediction, publishing, training
from jamcast.operators.examples import SPLIT_SEED, TRAIN_PERCENT
from jamcast.operators.features import LOOKBACK, MINUTE_WINDOW
from jamcast.operators.models import MIN_ACCURACY
from jamcast.plans.catalog import all_queries
from jamcast.session import build_session
from jamcast.sources import schemas
from jamcast.sources.files import read_table, replace_output, stream_table
from jamcast.sources.stores import Locations, Stores
from jamcast.sources.topics import topic_at
from jamcast.streaming import (
    alerts,
    boards,
    corrections,
    ingest,
    service,
    serving,
    sessions,
)
from jamcast.streaming.runner import LIVE, BatchTrigger, await_queries

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], None]

_TOPIC_JOBS = {
    "alerts": alerts.start_alerts,
    "sessions": sessions.start_sessions,
    "sliding-speed": ingest.start_sliding_speed,
    "closed-buckets": ingest.start_closed_buckets,
    "wall-clock-buckets": ingest.start_wall_clock_buckets,
    "corrected-buckets": corrections.start_late_corrections,
    "deduplicated-buckets": corrections.start_deduplicated_buckets,
}


def _resolve_locations(args: Arguments) -> Locations:
    overrides = {field.name: getattr(args, field.name) for field in fields(Locations)}
    return Locations.under(
        args.root, **{name: path for name, path in overrides.items() if path}
    )


def _build_trigger_config(args: Arguments) -> BatchTrigger:
    return BatchTrigger(interval=None if args.drain else args.interval)


def _print_counts(df: DataFrame, column: str) -> None:
    df.groupBy(column).count().orderBy(column).show()


def _run_ingest(spark: SparkSession, args: Arguments) -> None:
    """Reduce the topic to minute sums in the bucket store."""
    await_queries(
        ingest.start_ingest(
            args.topic.stream(spark),
            _resolve_locations(args),
            _build_trigger_config(args),
            zone=args.zone,
        )
    )


def _run_train(spark: SparkSession, args: Arguments) -> None:
    """Fit a model for every target and publish those that pass the accuracy gate."""
    train_args = (
        spark,
        _resolve_locations(args),
        args.at and parse_local_minute(args.at, args.zone),
        args.lookback,
    )
    train_kwargs = {
        "lags": args.lags,
        "train_percent": args.train_percent,
        "seed": args.seed,
    }
    _print_counts(
        training.train(*train_args, args.min_accuracy, **train_kwargs, zone=args.zone),
        "status",
    )
    if args.with_pooled:
        training.train_pooled(*train_args, zone=args.zone)


def _run_predict(spark: SparkSession, args: Arguments) -> None:
    """Forecast one minute for every target into the prediction store."""
    predict = (
        prediction.predict_with_fallback if args.with_pooled else prediction.predict
    )
    _print_counts(
        predict(
            spark, _resolve_locations(args), args.minute, lags=args.lags, zone=args.zone
        ),
        "verdict",
    )


def _run_cycle(spark: SparkSession, args: Arguments) -> None:
    """Drain the topic, train, and forecast the next minute."""
    summary = cycle.run_cycle(
        spark,
        args.topic,
        _resolve_locations(args),
        args.lookback,
        args.min_accuracy,
        args.zone,
    )
    _print_counts(summary, "verdict")


def _run_service(spark: SparkSession, args: Arguments) -> None:
    """Run ingest, forecasting and periodic retraining side by side."""
    messages = args.topic.stream(spark)
    retrain_interval = timedelta(minutes=args.retrain_minutes)
    service.run_service(
        messages,
        _resolve_locations(args),
        args.output,
        _build_trigger_config(args),
        retrain_interval,
        zone=args.zone,
    )


def _run_stream(spark: SparkSession, args: Arguments) -> None:
    """Keep a further table up to date from the topic."""
    stores = Stores(spark, _resolve_locations(args))
    messages = args.topic.stream(spark)
    sink_args = (
        args.output,
        f"{stores.locations.checkpoints}/{args.job}",
        _build_trigger_config(args),
    )
    if args.job == "forecasts":
        await_queries(
            serving.start_live_forecast(messages, stores.locations, *sink_args)
        )
    else:
        await_queries(_TOPIC_JOBS[args.job](messages, *sink_args))


def _run_board(spark: SparkSession, args: Arguments) -> None:
    """Keep the monitors' status, or the forecasts' outcomes, up to date from the stores."""
    stores = Stores(spark, _resolve_locations(args))
    sink_args = (
        args.output,
        f"{stores.locations.checkpoints}/{args.board}",
        _build_trigger_config(args),
    )
    bucket_writes = stores.buckets.stream_writes()
    if args.board == "status":
        await_queries(
            boards.start_status_board(bucket_writes, *sink_args, zone=args.zone)
        )
    else:
        await_queries(
            boards.start_outcomes(
                stores.predictions.stream_writes(),
                bucket_writes,
                *sink_args,
                zone=args.zone,
            )
        )


def _run_answer(spark: SparkSession, args: Arguments) -> None:
    """Answer a table of forecast requests with the published models."""
    requests = read_table(spark, args.requests, schemas.REQUESTS)
    _print_counts(
        prediction.run_batch_prediction(
            requests, _resolve_locations(args), args.output, zone=args.zone
        ),
        "status",
    )


def _run_serve(spark: SparkSession, args: Arguments) -> None:
    """Answer forecast requests as their files arrive."""
    requests = stream_table(spark, args.requests, schemas.REQUESTS)
    await_queries(
        serving.start_request_serving(
            requests,
            _resolve_locations(args),
            args.output,
            _build_trigger_config(args),
            zone=args.zone,
        )
    )


def _run_gate(spark: SparkSession, args: Arguments) -> None:
    """Publish the accepted ones among models that were fitted elsewhere."""
    candidates = read_table(spark, args.candidates, schemas.CANDIDATES)
    _print_counts(
        publishing.publish_candidates(
            candidates, _resolve_locations(args), args.min_accuracy
        ),
        "n_accepted",
    )


def _run_publish(spark: SparkSession, args: Arguments) -> None:
    """Send typed readings to the topic as their files arrive."""
    readings = stream_table(spark, args.readings, schemas.READINGS)
    await_queries(
        *ingest.start_publishing(
            readings, args.topic, _resolve_locations(args), _build_trigger_config(args)
        )
    )


def _run_backfill(spark: SparkSession, args: Arguments) -> None:
    """Replay the whole topic in batch and merge its minute sums into the bucket store."""
    stores = Stores(spark, _resolve_locations(args), args.zone)
    archive.backfill(
        args.topic.read(spark),
        stores.buckets,
        f"{stores.locations.quarantine}/backfill",
    )


def _run_compact(spark: SparkSession, args: Arguments) -> None:
    """Copy a store to a new folder without the writes that were replaced."""
    getattr(Stores(spark, _resolve_locations(args)), args.store).compact_into(
        args.output
    )


def _run_query(spark: SparkSession, args: Arguments) -> None:
    """Run a ready-made query over a folder of input tables."""
    result = all_queries()[args.name](spark, args.data)
    if args.output:
        replace_output(result, args.output)
    else:
        result.show()


def _validate_minute(text: str) -> str:
    """Validate a minute argument before starting Spark."""
    try:
        minute_from_text(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error
    return text


def _add_store_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--root", required=True, help="the folder that holds the deployment's tables"
    )
    for field in fields(Locations):
        parser.add_argument(
            f"--{field.name}", metavar="PATH", help=f"instead of ROOT/{field.name}"
        )


def _add_topic_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--topic",
        required=True,
        type=topic_at,
        help="kafka://BROKERS/NAME, or a folder",
    )


def _add_timezone_options(parser: argparse.ArgumentParser) -> None:
    help_text = "the time zone of store keys and typed minutes (default: %(default)s)"
    parser.add_argument("--zone", type=known_zone, default=UTC_ZONE, help=help_text)


def _add_lag_options(parser: argparse.ArgumentParser) -> None:
    help_text = "the minutes that the features span (default: %(default)s)"
    parser.add_argument("--lags", type=int, default=MINUTE_WINDOW.lags, help=help_text)


def _add_trigger_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--drain", action="store_true", help="take what is there, then stop"
    )
    parser.add_argument(
        "--interval",
        default=LIVE.interval,
        help="between batches (default: %(default)s)",
    )


def _add_gate_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--min-accuracy",
        type=float,
        default=MIN_ACCURACY,
        help="(default: %(default)s)",
    )


def _add_training_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--lookback",
        type=int,
        default=LOOKBACK,
        help="in minutes (default: %(default)s)",
    )
    _add_gate_options(parser)


def _add_output_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--output", required=True, help="the folder for the result")


def _add_request_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--requests", required=True, help="a Parquet file or folder of requests"
    )
    _add_output_options(parser)


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser. The parsed arguments expose the selected command's handler as ``run``."""
    parser = argparse.ArgumentParser(
        prog="jamcast", description="Road congestion forecasting on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Command, *option_groups: Callable
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for add_options in option_groups:
            add_options(command)
        return command

    store_options = _add_store_options, _add_timezone_options
    ingest_options = *store_options, _add_topic_options
    add_command("ingest", _run_ingest, *ingest_options, _add_trigger_options)

    command = add_command(
        "train", _run_train, *store_options, _add_training_options, _add_lag_options
    )
    command.add_argument(
        "--at",
        type=_validate_minute,
        help="'yyyy-MM-dd HH:mm' (default: the newest, even if open)",
    )
    command.add_argument(
        "--train-percent",
        type=int,
        default=TRAIN_PERCENT,
        help="(default: %(default)s)",
    )
    command.add_argument(
        "--seed",
        type=int,
        default=SPLIT_SEED,
        help="of the holdout split (default: %(default)s)",
    )
    command.add_argument(
        "--with-pooled",
        action="store_true",
        help="also publish one model for the whole network",
    )

    command = add_command("predict", _run_predict, *store_options, _add_lag_options)
    command.add_argument(
        "--minute", type=_validate_minute, help="'yyyy-MM-dd HH:mm' (default: the next)"
    )
    command.add_argument(
        "--with-pooled",
        action="store_true",
        help="use the pooled model for targets without one",
    )

    add_command("cycle", _run_cycle, *ingest_options, _add_training_options)

    command = add_command(
        "service",
        _run_service,
        *ingest_options,
        _add_trigger_options,
        _add_output_options,
    )
    command.add_argument(
        "--retrain-minutes", type=float, default=15, help="(default: %(default)s)"
    )

    command = add_command(
        "stream",
        _run_stream,
        _add_store_options,
        _add_topic_options,
        _add_trigger_options,
        _add_output_options,
    )
    command.add_argument("job", choices=[*_TOPIC_JOBS, "forecasts"])

    command = add_command(
        "board", _run_board, *store_options, _add_trigger_options, _add_output_options
    )
    command.add_argument("board", choices=["status", "outcomes"])

    add_command("answer", _run_answer, *store_options, _add_request_options)
    add_command(
        "serve", _run_serve, *store_options, _add_request_options, _add_trigger_options
    )

    command = add_command("gate", _run_gate, _add_store_options, _add_gate_options)
    command.add_argument(
        "--candidates", required=True, help="a Parquet file or folder of fitted models"
    )

    command = add_command(
        "publish",
        _run_publish,
        _add_store_options,
        _add_topic_options,
        _add_trigger_options,
    )
    command.add_argument(
        "--readings", required=True, help="a Parquet file or folder of readings"
    )

    add_command("backfill", _run_backfill, *ingest_options)

    command = add_command("compact", _run_compact, _add_store_options)
    command.add_argument(
        "store", choices=["buckets", "predictions", "models", "registry"]
    )
    command.add_argument(
        "--output", required=True, help="a folder that does not exist yet"
    )

    command = add_command("query", _run_query)
    command.add_argument(
        "name",
        choices=sorted(all_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    command.add_argument("--data", required=True, help="the folder of input tables")
    command.add_argument(
        "--output", help="write the result here instead of showing its first rows"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = build_parser().parse_args(argv)
    args.run(SparkSession.getActiveSession() or build_session(), args)
