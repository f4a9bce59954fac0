"""The command line: one subcommand per job."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from usagerank.errors import InvalidInput
from usagerank.operators.blocks import FeatureSpec
from usagerank.plans.end_to_end import STAGES, run_end_to_end
from usagerank.plans.evaluation_job import EvaluationFiles, evaluate_model
from usagerank.plans.feature_job import run_feature_job
from usagerank.plans.ranking_job import run_ranking_job
from usagerank.plans.refresh import FeatureTable
from usagerank.plans.scoring_job import score_logs, train_stack
from usagerank.runtime import build_session
from usagerank.sources import files
from usagerank.sources.inputs import Source, TextDelivery, open_inputs
from usagerank.sources.schemas import LOG_TABLES, TEXT_SCHEMAS
from usagerank.sources.text import read_all_lines
from usagerank.sources.warehouse import Warehouse
from usagerank.streaming.activity import DailyActivityStream
from usagerank.streaming.features import (
    CallFeatureStream,
    MessagePivotStream,
    TopSiteStream,
)
from usagerank.streaming.ingest import TextIngestStream
from usagerank.streaming.job import read_input_streams
from usagerank.streaming.scoring import ScoringRosterStream, ScoringStream

logger = logging.getLogger("usagerank")

STREAMS = {
    "text": TextIngestStream,
    "calls": CallFeatureStream,
    "messages": MessagePivotStream,
    "top-site": TopSiteStream,
    "daily": DailyActivityStream,
    "scoring-roster": ScoringRosterStream,
    "scores": ScoringStream,
}


def main(arguments: Sequence[str] | None = None) -> int:
    """Run a job. The exit status is 1 if it refuses its input or its output folder."""
    options = _parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    try:
        options.run(build_session(), options)
    except (InvalidInput, FileExistsError) as refusal:
        logger.error("%s", refusal)
        return 1
    return 0


def _features(spark: SparkSession, options: Namespace) -> None:
    """Write the scoring roster and both feature matrices."""
    run_feature_job(spark, _source(spark, options), options.output, options.single_file)


def _rank(spark: SparkSession, options: Namespace) -> None:
    """Fit the stack on a training matrix and rank the users of a scoring matrix."""
    matrices = (options.train_matrix, options.score_matrix)
    run_ranking_job(spark, *matrices, options.output, single_file=options.single_file)


def _run(spark: SparkSession, options: Namespace) -> None:
    """Go from logs to a ranking, skipping the stages that the work folder already holds."""
    source = _source(spark, options)
    run_end_to_end(spark, source, options.work_folder, stop_after=options.stop_after)


def _train(spark: SparkSession, options: Namespace) -> None:
    """Fit the stack on the roster and the training logs, and save it."""
    train_stack(spark, _source(spark, options), options.model)


def _evaluate(spark: SparkSession, options: Namespace) -> None:
    """Measure and calibrate a saved stack on labelled users that it has not seen."""
    source = _source(spark, options)
    evaluate_model(spark, source, options.model, options.output, options.period_days)


def _score(spark: SparkSession, options: Namespace) -> None:
    """Rank the users of the scoring logs with a saved stack."""
    source = _source(spark, options)
    calibration = None
    if options.evaluation:
        calibration = EvaluationFiles(options.evaluation).calibration_for(
            spark, options.model
        )
    score_logs(
        spark, source, options.model, options.output, options.single_file, calibration
    )


def _ingest(spark: SparkSession, options: Namespace) -> None:
    """Load a text delivery into typed tables and a quarantine."""
    lines = read_all_lines(spark, options.input)
    warehouse = Warehouse(spark, options.warehouse)
    warehouse.load(lines, options.delivery)
    for name, outcome, count in sorted(
        warehouse.account(lines, options.delivery).collect()
    ):
        logger.info("%s: %d lines %s", name, count, outcome)


def _refresh(spark: SparkSession, options: Namespace) -> None:
    """Merge the deliveries that are new into a stored feature table."""
    logs = open_inputs(
        spark, _source(spark, options), options.table, LOG_TABLES
    ).user_logs()
    if options.from_day is not None:
        logs = {
            name: log.where(f"load_day >= {options.from_day}")
            for name, log in logs.items()
        }
    logger.info(
        "merged %d deliveries", len(FeatureTable(spark, options.table).refresh(logs))
    )


def _aggregate(spark: SparkSession, options: Namespace) -> None:
    """Compute the feature blocks that a JSON file declares, for any Parquet log."""
    spec = FeatureSpec.from_dict(files.read_json(spark, options.spec))
    spec.compute(spark.read.parquet(options.log)).write.parquet(options.output)


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Follow an inbox with a streaming job, resuming where it stopped."""
    settings = {}
    if options.job == "calls":
        settings["roster"] = spark.read.parquet(_required(options, "roster"))
    if options.job == "scores":
        settings["model_folder"] = _required(options, "model")
    job = STREAMS[options.job](spark, options.folder, **settings)
    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    job.start(read_input_streams(spark, options.inbox), **trigger).awaitTermination()


def _parser() -> ArgumentParser:
    parser = ArgumentParser(
        "usagerank", description="Features and rankings from activity logs."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run: Callable, *paths: str, parents: Sequence[ArgumentParser] = ()):
        name = run.__name__.lstrip("_")
        summary = run.__doc__
        subparser = commands.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(run=run)
        for path in paths:
            subparser.add_argument(path)
        return subparser

    source = ArgumentParser(add_help=False)
    source.add_argument("input", help="a folder of TABLE.parquet tables")
    kind = source.add_mutually_exclusive_group()
    kind.add_argument(
        "--text", action="store_true", help="read TABLE.txt files instead"
    )
    kind.add_argument(
        "--warehouse", action="store_true", help="read what 'ingest' has loaded"
    )
    source.add_argument(
        "--file",
        action="append",
        default=[],
        type=_file_name,
        metavar="TABLE=NAME",
        help="a text file that has another name; implies --text",
    )
    source.add_argument(
        "--clean-roster",
        action="store_true",
        help="set repeated and badly labelled users aside; implies --text",
    )
    result = ArgumentParser(add_help=False)
    result.add_argument(
        "--single-file", action="store_true", help="write each CSV as one part"
    )

    command(_features, "output", parents=[source, result])
    command(_rank, "train_matrix", "score_matrix", "output", parents=[result])
    run = command(_run, "work_folder", parents=[source])
    run.add_argument("--stop-after", choices=STAGES, default=STAGES[-1])
    command(_train, "model", parents=[source])
    evaluate = command(_evaluate, "model", "output", parents=[source])
    evaluate.add_argument(
        "--period-days", type=int, help="also backtest, in periods this long"
    )
    score = command(_score, "model", "output", parents=[source, result])
    score.add_argument(
        "--evaluation", help="calibrate the scores by this output of 'evaluate'"
    )
    ingest = command(_ingest, "input", "warehouse")
    ingest.add_argument("delivery", type=int, help="a number that is loaded only once")
    refresh = command(_refresh, "table", parents=[source])
    refresh.add_argument(
        "--from-day", type=int, help="do not read deliveries before this day"
    )
    command(_aggregate, "log", "spec", "output")
    stream = command(_stream, "inbox", "folder")
    stream.add_argument("--job", choices=STREAMS, required=True)
    stream.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    stream.add_argument("--roster", help="the roster table, for the job 'calls'")
    stream.add_argument("--model", help="the saved stack, for the job 'scores'")
    return parser


def _source(spark: SparkSession, options: Namespace) -> Source:
    if options.warehouse:
        return Warehouse(spark, options.input)
    if options.text or options.file or options.clean_roster:
        return TextDelivery(options.input, dict(options.file), options.clean_roster)
    return options.input


def _file_name(argument: str) -> tuple[str, str]:
    table, _, name = argument.partition("=")
    if table not in TEXT_SCHEMAS or not name:
        raise ArgumentTypeError(f"expected TABLE=NAME with one of {list(TEXT_SCHEMAS)}")
    return table, name


def _required(options: Namespace, name: str) -> str:
    if getattr(options, name) is None:
        raise InvalidInput(f"the job {options.job!r} needs --{name}")
    return getattr(options, name)
