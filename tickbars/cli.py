"""Command-line interface with one subcommand per job. Exits with status 1 on failure so a scheduler can react."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame

from tickbars import schemas
from tickbars.functions.times import date_range, timestamp_literal, utc_today
from tickbars.operators.frames import create_small_df
from tickbars.plans import build, daily, extract, load, recovery
from tickbars.plans.catalog import Schemas, ViewNames
from tickbars.plans.changes import Models, evaluate_model_change, sql_model
from tickbars.plans.fetch import fetch_runs
from tickbars.plans.warehouse import Warehouse
from tickbars.quality.data_tests import DataTestsFailed
from tickbars.quality.loads import ERROR_AFTER, WARN_AFTER, check_freshness_at
from tickbars.session import build_session
from tickbars.sources.layouts import STANDARD_LAYOUT, Layout
from tickbars.sources.provider import TOKEN_ENV_VAR, Provider
from tickbars.storage.table import Transform
from tickbars.streaming.finalized import FinalizedBars
from tickbars.streaming.monitors import LoadMonitor, PriceAlerts
from tickbars.streaming.tables import DailyPrices, RawLoader, StagedTicks

log = logging.getLogger("tickbars")

Options = argparse.Namespace

STREAMS = {
    "raw": RawLoader,
    "staged-ticks": StagedTicks,
    "daily-prices": DailyPrices,
    "finalized-bars": FinalizedBars,
    "price-alerts": PriceAlerts,
    "load-monitor": LoadMonitor,
}


def _parse_timestamp(text: str) -> datetime:
    if text == "now":
        return datetime.now(UTC)
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _parse_hours(text: str) -> timedelta:
    return timedelta(hours=float(text))


def _parse_layout(text: str) -> Layout:
    settings = json.loads(text)
    return Layout(
        **settings | {"prices": tuple(settings.get("prices", STANDARD_LAYOUT.prices))}
    )


def _parse_parameter(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _load_sql_model(path: str) -> Transform:
    return sql_model(Path(path).read_text(encoding="utf-8"))


def _get_layouts(options: Options) -> Sequence[Layout]:
    return options.layout or [STANDARD_LAYOUT]


def _get_load_time(options: Options) -> datetime | None:
    """Return the load timestamp (the current time by default), or None to use the job's scheduled time."""
    return None if options.loaded_at == "due" else _parse_timestamp(options.loaded_at)


def _build_provider(options: Options) -> Provider:
    provider = Provider(
        options.base_url,
        path=options.path,
        layouts=_get_layouts(options),
        token_parameter=options.token_parameter,
        max_connections=options.max_connections,
        ask_all=options.ask_all,
    )
    return replace(
        provider, parameters=provider.parameters | dict(options.parameter or ())
    )


def _get_responses(
    warehouse: Warehouse, options: Options, run_dates: Sequence[date]
) -> extract.Responses:
    """Read recorded responses if given, otherwise fetch the run dates from the live provider."""
    spark = warehouse.spark
    if options.responses:
        return spark.read.schema(schemas.API_RESPONSES).parquet(options.responses)
    if options.listings:
        symbols_df = spark.read.schema(schemas.LISTINGS).parquet(options.listings)
    else:
        symbols_df = create_small_df(
            spark, [(symbol,) for symbol in options.symbols.split(",")], "symbol string"
        )
    return fetch_runs(symbols_df, _build_provider(options), run_dates).scan


def _run(warehouse: Warehouse, options: Options) -> bool:
    """Extract, load, model and test one run date."""
    responses = _get_responses(warehouse, options, [options.date])
    report = daily.run_daily(
        warehouse,
        responses,
        [options.date],
        layouts=_get_layouts(options),
        **_build_run_kwargs(options),
    )
    _write_counts(report.symbol_counts, options)
    return _print_report(report)


def _resume(warehouse: Warehouse, options: Options) -> bool:
    """Resume a run that stopped after the extract step, without calling the provider."""
    return _print_report(daily.resume_daily(warehouse, **_build_run_kwargs(options)))


def _build_run_kwargs(options: Options) -> dict:
    return {
        "loaded_at": _get_load_time(options),
        "gate": not options.no_gate,
        "incremental": options.incremental,
    }


def _write_counts(counts_df: DataFrame, options: Options) -> None:
    if options.counts:
        counts_df.write.mode("append").parquet(options.counts)


def _print_report(report: daily.RunReport) -> bool:
    for test_result in report.verdicts:
        log.log(
            logging.ERROR if test_result.failures else logging.INFO, "%s", test_result
        )
    log.info(
        "The new fact table was %s", "published" if report.published else "refused"
    )
    return report.succeeded


def _extract(warehouse: Warehouse, options: Options) -> bool:
    """Extract one run date to the landing zone."""
    responses = _get_responses(warehouse, options, [options.date])
    report = extract.extract_day(
        warehouse.landing, responses, options.date, _get_layouts(options)
    )
    _write_counts(report.symbol_counts, options)
    return True


def _load(warehouse: Warehouse, options: Options) -> bool:
    """Append one landed run date to the raw table."""
    loaded_at = _get_load_time(options)
    load.load_day(
        warehouse, options.date, timestamp_literal(loaded_at) if loaded_at else None
    )
    return True


def _catch_up(warehouse: Warehouse, options: Options) -> bool:
    """Load the landed dates that are missing from the raw table."""
    return not any(file.problem for file in load.load_pending_dates(warehouse))


def _backfill(warehouse: Warehouse, options: Options) -> bool:
    """Extract and load a range of past run dates."""
    responses = _get_responses(
        warehouse, options, date_range(options.first, options.last)
    )
    outcomes = daily.backfill(
        warehouse, responses, options.first, options.last, _get_layouts(options)
    )
    return not any(outcome.failed_task for outcome in outcomes)


def _replay(warehouse: Warehouse, options: Options) -> bool:
    """Reload a range of landed dates and rebuild the fact table."""
    report = daily.replay(warehouse, options.first, options.last, options.loaded_at)
    return not any(file.problem for file in report.files)


def _withdraw(warehouse: Warehouse, options: Options) -> bool:
    """Remove bad run dates from the landing zone and the raw table. The next build updates the fact table."""
    recovery.withdraw_dates(
        warehouse,
        (
            recovery.find_invalid_price_dates(warehouse)
            if options.unusable
            else options.date
        ),
    )
    return True


def _roll_back(warehouse: Warehouse, options: Options) -> bool:
    """Roll back to the previously published fact table."""
    recovery.roll_back(warehouse)
    return True


def _models(warehouse: Warehouse, options: Options) -> bool:
    """Publish the views and rebuild the fact table from the full raw table, without running data tests."""
    build.run_models(warehouse)
    return True


def _test(warehouse: Warehouse, options: Options) -> bool:
    """Run the data tests on staging and the published fact table."""
    log.info("All %d data tests passed", len(build.run_data_tests(warehouse)))
    return True


def _freshness(warehouse: Warehouse, options: Options) -> bool:
    """Check the age of the latest load."""
    thresholds = {"warn_after": options.warn_after, "error_after": options.error_after}
    result = check_freshness_at(
        warehouse.raw.read(), options.as_of, **thresholds
    ).first()
    level = {"pass": logging.INFO, "warn": logging.WARNING, "error": logging.ERROR}[
        result.status
    ]
    log.log(
        level,
        "Freshness: %s, the newest load is %s seconds old",
        result.status,
        result.age_seconds,
    )
    return result.status != "error"


def _publish(warehouse: Warehouse, options: Options) -> bool:
    """Register raw and the three models in the session catalog, one schema each. Later jobs reuse these names."""
    layer_schemas = Schemas(
        *(getattr(options, f"{layer}_schema") for layer in Schemas._fields)
    )
    warehouse.publish_views(ViewNames.in_schemas(layer_schemas))
    return True


def _check_change(warehouse: Warehouse, options: Options) -> bool:
    """Build changed models in isolation from production, test both versions, and count the changed fact rows."""
    overrides = {model.name: getattr(options, model.name) for model in fields(Models)}
    evaluation = evaluate_model_change(
        warehouse, Models(**{name: model for name, model in overrides.items() if model})
    )
    for before, after in zip(
        evaluation.production.verdicts, evaluation.candidate.verdicts, strict=True
    ):
        log.info(
            "%s.%s: %d failures, was %d",
            after.model,
            after.test_name,
            after.failures,
            before.failures,
        )
    changed_df = evaluation.differences().where("change_kind <> 'unchanged'")
    if options.output:
        changed_df.write.parquet(options.output)
        changed_df = warehouse.spark.read.parquet(options.output)
    log.info(
        "Altered fact rows: %s",
        dict(changed_df.groupBy("change_kind").count().collect()) or "none",
    )
    evaluation.require_pass()
    return True


def _superseded(warehouse: Warehouse, options: Options) -> bool:
    """List the replaced, compacted, rejected and unfinished folders, to be removed once no job or query uses them."""
    for folder in warehouse.superseded_folders():
        print(folder)
    return True


def _compact(warehouse: Warehouse, options: Options) -> bool:
    """Compact the small parts of the raw table into large files."""
    log.info("Merged %d parts", warehouse.raw.compact())
    return True


def _stream(warehouse: Warehouse, options: Options) -> bool:
    """Run a streaming job on Parquet files arriving in a folder. Its tables go under streams/NAME in the warehouse."""
    job = STREAMS[options.name](
        warehouse.spark, f"{warehouse.root}/streams/{options.name}"
    )
    job.follow(options.inbox, options.every_seconds, options.files_per_batch)
    return True


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tickbars", description=__doc__)
    parser.add_argument(
        "--warehouse",
        required=True,
        help="root folder of the landing zone and the tables",
    )
    parser.add_argument(
        "--history",
        help="existing Parquet rows, with all of raw's columns, to start raw with",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, job: Callable[[Warehouse, Options], bool]
    ) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        command_parser.set_defaults(job=job)
        return command_parser

    run_parser = add_command("run", _run)
    resume_parser = add_command("resume", _resume)
    extract_parser = add_command("extract", _extract)
    load_parser = add_command("load", _load)
    add_command("models", _models)
    add_command("test", _test)
    add_command("catch-up", _catch_up)
    backfill_parser = add_command("backfill", _backfill)
    replay_parser = add_command("replay", _replay)
    freshness_parser = add_command("freshness", _freshness)
    stream_parser = add_command("stream", _stream)
    publish_parser = add_command("publish", _publish)
    check_parser = add_command("check-change", _check_change)
    withdraw_group = add_command("withdraw", _withdraw).add_mutually_exclusive_group(
        required=True
    )
    add_command("roll-back", _roll_back)
    add_command("compact", _compact)
    add_command("superseded", _superseded)

    for subparser in (run_parser, extract_parser, load_parser):
        subparser.add_argument(
            "--date",
            type=date.fromisoformat,
            default=utc_today(),
            help="run date; today in UTC by default",
        )
    for subparser in (run_parser, extract_parser, backfill_parser):
        source_group = subparser.add_mutually_exclusive_group(required=True)
        source_group.add_argument(
            "--symbols", help="comma-separated symbols to request"
        )
        source_group.add_argument(
            "--listings", help="Parquet table of the symbols to request"
        )
        source_group.add_argument(
            "--responses",
            help="Parquet table of recorded responses, in place of the provider",
        )
        subparser.add_argument(
            "--base-url",
            help=f"the provider; executors read its token from {TOKEN_ENV_VAR}",
        )
        subparser.add_argument(
            "--path",
            default=Provider.path,
            help="the request's path, with {symbol} and maybe {date}",
        )
        subparser.add_argument(
            "--parameter",
            type=_parse_parameter,
            action="append",
            help="NAME=VALUE, maybe with {date}",
        )
        subparser.add_argument(
            "--token-parameter",
            help="send the token as this query parameter, not as a bearer header",
        )
        subparser.add_argument(
            "--max-connections", type=int, default=Provider.max_connections
        )
        subparser.add_argument(
            "--ask-all",
            action="store_true",
            help="finish an attempt even after a request has failed",
        )
        subparser.add_argument(
            "--layout",
            type=_parse_layout,
            action="append",
            help="a Layout's fields as JSON; may be repeated",
        )
    for subparser in (run_parser, extract_parser):
        subparser.add_argument(
            "--counts", help="Parquet table to which the records per symbol are added"
        )
    for subparser in (run_parser, resume_parser, load_parser):
        subparser.add_argument(
            "--loaded-at",
            default="now",
            help="a time, 'now', or 'due' for the run date plus 30 hours",
        )
    for subparser in (run_parser, resume_parser):
        subparser.add_argument(
            "--no-gate",
            action="store_true",
            help="publish the fact table even if a test fails",
        )
        subparser.add_argument(
            "--incremental",
            action="store_true",
            help="rebuild only the bars that new loads touch",
        )
    for layer, schema in Schemas()._asdict().items():
        publish_parser.add_argument(f"--{layer}-schema", default=schema)
    for model in fields(Models):
        check_parser.add_argument(
            f"--{model.name}",
            type=_load_sql_model,
            metavar="FILE",
            help="its new SQL, from {source}",
        )
    check_parser.add_argument("--output", help="new folder for the altered rows")
    withdraw_group.add_argument(
        "--date",
        type=date.fromisoformat,
        action="append",
        help="a run date; may be repeated",
    )
    withdraw_group.add_argument(
        "--unusable",
        action="store_true",
        help="all dates with a price that fails the models",
    )
    backfill_parser.add_argument("--first", type=date.fromisoformat, required=True)
    backfill_parser.add_argument("--last", type=date.fromisoformat, required=True)
    replay_parser.add_argument("--first", type=date.fromisoformat, default=date.min)
    replay_parser.add_argument(
        "--last",
        type=date.fromisoformat,
        default=date.max,
        help="the newest landed date by default",
    )
    replay_parser.add_argument("--loaded-at", type=_parse_timestamp, default="now")
    freshness_parser.add_argument("--as-of", type=_parse_timestamp, default="now")
    freshness_parser.add_argument(
        "--warn-after", type=_parse_hours, default=WARN_AFTER, metavar="HOURS"
    )
    freshness_parser.add_argument(
        "--error-after", type=_parse_hours, default=ERROR_AFTER, metavar="HOURS"
    )
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument(
        "--inbox", required=True, help="folder in which landed lines or raw rows arrive"
    )
    stream_parser.add_argument(
        "--every-seconds",
        type=int,
        help="keep running at this pace; by default, stop when caught up",
    )
    stream_parser.add_argument("--files-per-batch", type=int)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Parse the arguments, run the selected job and return the exit status."""
    parser = _parser()
    options = parser.parse_args(argv)
    if "base_url" in options and not (options.responses or options.base_url):
        parser.error("--base-url is needed to request symbols")
    if options.job is _backfill and not (
        options.responses or _build_provider(options).takes_dates
    ):
        parser.error(
            "a backfill needs {date} in --path or a --parameter, or every date would get the latest ticks"
        )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        succeeded = options.job(
            Warehouse(build_session(), options.warehouse, options.history), options
        )
    except (
        extract.ExtractFailed,
        load.LoadFailed,
        recovery.RecoveryFailed,
        DataTestsFailed,
    ) as error:
        log.error("%s", error)
        succeeded = False
    return 0 if succeeded else 1
