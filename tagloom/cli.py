"""Command-line interface with one subcommand per job."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

import tagloom
from tagloom import schema
from tagloom.functions.hashing import DEFAULT_WIDTH
from tagloom.jobs import end_to_end, prepare, profile, score, train
from tagloom.learning import studies
from tagloom.learning.search import DEFAULT_GRID, Grid
from tagloom.learning.settings import (
    DEFAULT_SETTINGS,
    PENALTIES,
    SPARSE_SETTINGS,
    SvmSettings,
)
from tagloom.operators.features import TextFeaturizer
from tagloom.operators.metrics import STANDARD_SCORERS
from tagloom.operators.profile import DEFAULT_TOP_K
from tagloom.operators.splits import Split
from tagloom.plans import (
    overview,
    preparation,
    quality,
    scoring,
    streams,
    text,
    training,
)
from tagloom.session import build_session
from tagloom.sources import files, scratch
from tagloom.sources.models import ModelError
from tagloom.sources.tables import check_no_path_overlap, read_texts, write_table
from tagloom.streaming import refresh, requests, totals
from tagloom.streaming.prepare import prepare_arrivals
from tagloom.streaming.runtime import StreamOptions, await_all

PREVIEW_ROWS = 250
# Applies only when this process starts the JVM; under spark-submit the heap size is already set.
LAUNCH_SETTINGS = {"spark.driver.memory": "8g"}


def _label_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--labels", nargs="+", metavar="NAME", help="the label names, in order"
    )


def _delivery_options(parser: ArgumentParser) -> None:
    _label_options(parser)
    parser.add_argument(
        "--label-count", type=int, metavar="N", help="by default from the data"
    )
    parser.add_argument("--format", choices=prepare.FORMATS, default="csv")
    parser.add_argument(
        "--strict", action="store_true", help="fail on an unreadable CSV record"
    )


def _build_input_batch(args: Namespace) -> prepare.Delivery:
    return prepare.Delivery(
        args.messages,
        args.categories,
        format=args.format,
        strict=args.strict,
        labels=args.labels,
        n_labels=args.label_count,
    )


def _feature_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--lexicon",
        metavar="FOLDER",
        help="holds nouns.parquet and noun_exceptions.parquet",
    )
    parser.add_argument(
        "--no-lexicon", action="store_true", help="leave the words as they are"
    )
    parser.add_argument(
        "--width", type=int, default=DEFAULT_WIDTH, help="number of hash buckets"
    )
    parser.add_argument(
        "--ngram-max",
        type=int,
        choices=(1, 2),
        default=2,
        help="1 leaves out word pairs",
    )


def _build_featurizer(spark: SparkSession, args: Namespace) -> TextFeaturizer:
    feature_options = {"ngram_max": args.ngram_max, "width": args.width}
    return train.text_steps(spark, args.lexicon, not args.no_lexicon, **feature_options)


def _make_svm_options_adder(defaults: SvmSettings) -> Callable[[ArgumentParser], None]:
    def add_svm_options(parser: ArgumentParser) -> None:
        parser.add_argument(
            "--c", type=float, default=defaults.c, help="the weight of the loss"
        )
        parser.add_argument("--penalty", choices=PENALTIES, default=defaults.penalty)
        parser.add_argument(
            "--max-iter", type=int, default=defaults.max_iter, metavar="N"
        )
        parser.add_argument(
            "--tolerance", type=float, default=defaults.tolerance, metavar="SHARE"
        )

    return add_svm_options


def _build_svm_settings(args: Namespace) -> SvmSettings:
    return SvmSettings(args.c, args.penalty, args.max_iter, args.tolerance)


def _grid_options(parser: ArgumentParser) -> None:
    parser.add_argument("--c", type=float, nargs="+", default=DEFAULT_GRID.c)
    parser.add_argument(
        "--penalty", choices=PENALTIES, nargs="+", default=DEFAULT_GRID.penalty
    )
    parser.add_argument(
        "--max-iter", type=int, nargs="+", default=DEFAULT_GRID.max_iter
    )
    parser.add_argument("--refit", choices=list(STANDARD_SCORERS), default="accuracy")


def _split_options(parser: ArgumentParser) -> None:
    parser.add_argument("--seed", type=int, default=Split.seed)
    parser.add_argument(
        "--test-share", type=float, default=Split.test_share, metavar="SHARE"
    )
    parser.add_argument("--folds", type=int, default=Split.n_folds, metavar="N")


def _build_split(args: Namespace) -> Split:
    return Split(args.seed, args.test_share, args.folds)


def _stream_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--checkpoint", metavar="FOLDER", help="by default beside the target"
    )
    parser.add_argument(
        "--follow", action="store_true", help="keep waiting for new files"
    )
    parser.add_argument(
        "--files-per-batch", type=int, default=StreamOptions.files_per_batch
    )
    parser.add_argument("--state-partitions", type=int, metavar="N")
    parser.add_argument(
        "--retain", type=int, metavar="N", help="keep this run's last N versions"
    )


def _build_stream_options(args: Namespace) -> StreamOptions:
    checkpoint = args.checkpoint or files.get_sibling_path(args.target, "checkpoint")
    return StreamOptions(
        checkpoint,
        args.files_per_batch,
        args.follow,
        args.state_partitions,
        args.retain,
    )


def _hot_id_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--hot-ids", type=int, nargs="+", default=(), help="often labelled ids"
    )


def _report_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--report", metavar="TABLE", help="by default beside the saved model"
    )


def _share_options(parser: ArgumentParser) -> None:
    parser.add_argument("--shares", type=float, nargs="+", default=studies.SHARES)


def _profile_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--top", type=int, default=DEFAULT_TOP_K, help="how many labels to rank"
    )


def _query_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "name", choices=sorted(get_named_queries()), metavar="name", help="%(choices)s"
    )
    parser.add_argument("--output", metavar="PATH", help="write the whole result")


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public query functions in ``tagloom.plans``, keyed by name."""
    return {
        name: function
        for module in (preparation, overview, text, training, scoring, quality, streams)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _show(df: DataFrame) -> None:
    """Print all rows. Intended for results whose size is bounded by the number of labels."""
    df.show(df.count(), truncate=False)


def _write_report(report_df: DataFrame, model_path: str, args: Namespace) -> None:
    written_df = write_table(
        report_df, args.report or files.get_sibling_path(model_path, "report")
    )
    _show(written_df.orderBy(written_df.columns[:2]))


def _prepare(spark: SparkSession, args: Namespace) -> None:
    """Join, decode and deduplicate an input batch, and overwrite the wide table."""
    prepare.prepare_batch(spark, _build_input_batch(args), args.target)


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Upsert an input batch by id into a table initialized from the stored table."""
    prepare.upsert_batch(spark, _build_input_batch(args), args.stored, args.target)


def _profile(spark: SparkSession, args: Namespace) -> None:
    """Write the top labels, the length histogram and each label's length distribution."""
    profile.profile_table(spark, args.stored, args.output, args.top)


def _export(spark: SparkSession, args: Namespace) -> None:
    """Export messages partitioned by label."""
    profile.export_by_label(spark, args.stored, args.target)


def _train(spark: SparkSession, args: Namespace) -> None:
    """Tune by cross-validation, save the best model and report on held-out messages."""
    grid = Grid(args.c, args.max_iter, args.penalty, range(1, args.ngram_max + 1))
    report_df = train.train_model(
        spark,
        args.stored,
        args.model,
        _build_featurizer(spark, args),
        grid,
        args.refit,
        _build_split(args),
    )
    _write_report(report_df, args.model, args)


def _fit(spark: SparkSession, args: Namespace) -> None:
    """Fit a model on all messages with fixed hyperparameters and report per-label convergence."""
    train.fit_model(
        spark,
        args.stored,
        args.model,
        _build_featurizer(spark, args),
        _build_svm_settings(args),
    )
    _write_report(train.fit_record(spark, args.model), args.model, args)


def _resume(spark: SparkSession, args: Namespace) -> None:
    """Resume training from a model, checkpointing so that an interrupted run is cheap to retry."""
    report_df = train.resume_training(
        spark, args.stored, args.start, args.model, _build_svm_settings(args)
    )
    _write_report(report_df, args.model, args)


def _challenge(spark: SparkSession, args: Namespace) -> None:
    """Train a challenger, compare it with the current model and serve the better one."""
    paths = args.stored, args.current, args.serving
    _write_report(
        train.challenge_model(
            spark, *paths, _build_svm_settings(args), _build_split(args)
        ),
        args.serving,
        args,
    )


def _calibrate(spark: SparkSession, args: Namespace) -> None:
    """Save a model with each label's decision threshold tuned to maximize F1."""
    report_df = train.calibrate_model(
        spark, args.stored, args.current, args.model, _build_split(args)
    )
    _write_report(report_df, args.model, args)


def _learning_curve(spark: SparkSession, args: Namespace) -> None:
    """Write the scores of models trained on increasing fractions of the messages."""
    check_no_path_overlap(spark, [args.stored], [args.target])
    curve_args = (
        _build_featurizer(spark, args),
        args.shares,
        _build_svm_settings(args),
        _build_split(args),
    )
    write_table(
        studies.learning_curve(read_texts(spark, args.stored), *curve_args), args.target
    )


def _probabilities(spark: SparkSession, args: Namespace) -> None:
    """Calibrate a copy of a model, and write each request's probability for each label."""
    input_paths = args.stored, args.current, args.requests
    score.estimate_probabilities(spark, *input_paths, args.model, args.target)


def _evaluate(spark: SparkSession, args: Namespace) -> None:
    """Write a model's classification report on labelled messages."""
    score.evaluate_model(spark, args.model, args.stored, args.target)


def _classify(spark: SparkSession, args: Namespace) -> None:
    """Write predictions for every request in a table."""
    score.classify_requests(spark, args.model, args.requests, args.target)


def _ask(spark: SparkSession, args: Namespace) -> None:
    """Show per-label predictions for one message."""
    _show(score.classify_texts(spark, args.model, [args.message]).drop("message"))


def _run_all_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--first-stage", choices=end_to_end.STAGES, default=end_to_end.STAGES[0]
    )


def _run_all(spark: SparkSession, args: Namespace) -> None:
    """Prepare an input batch, fit a model on it and classify requests."""
    featurizer = (
        None if args.first_stage == "classify" else _build_featurizer(spark, args)
    )
    pipeline_args = featurizer, _build_svm_settings(args), args.first_stage
    end_to_end.run_all(
        spark, _build_input_batch(args), args.requests, args.output, *pipeline_args
    )


def _stream_answers(spark: SparkSession, args: Namespace) -> None:
    """Classify incoming requests with exactly-once semantics."""
    await_all(
        requests.answer_requests(
            spark, args.model, args.source, args.target, _build_stream_options(args)
        )
    )


def _stream_hours(spark: SparkSession, args: Namespace) -> None:
    """Count the labels predicted for incoming requests in hourly event-time windows."""
    paths = args.model, args.source, args.target
    await_all(requests.count_hourly_labels(spark, *paths, _build_stream_options(args)))


def _stream_senders(spark: SparkSession, args: Namespace) -> None:
    """Track each sender's request count and latest prediction."""
    await_all(
        requests.track_senders(
            spark, args.model, args.source, args.target, _build_stream_options(args)
        )
    )


def _stream_prepare(spark: SparkSession, args: Namespace) -> None:
    """Add clean rows as messages and their labels arrive."""
    paths = (args.messages, args.categories, args.target)
    labels = args.labels or schema.LABELS
    await_all(
        *prepare_arrivals(
            spark, *paths, _build_stream_options(args), labels, args.hot_ids
        )
    )


def _stream_profile(spark: SparkSession, args: Namespace) -> None:
    """Maintain running counts by label and message length."""
    labels = args.labels or schema.LABELS
    await_all(
        totals.profile_messages(
            spark, args.source, args.target, _build_stream_options(args), labels
        )
    )


def _stream_reviews(spark: SparkSession, args: Namespace) -> None:
    """Update per-label metrics as reviews arrive."""
    labels = args.labels or schema.LABELS
    await_all(
        totals.score_reviews(
            spark, args.source, args.target, _build_stream_options(args), labels
        )
    )


def _stream_refresh(spark: SparkSession, args: Namespace) -> None:
    """Classify incoming requests with a saved model that is updated as reviews arrive."""
    options = _build_stream_options(args)
    labels = args.labels or schema.LABELS
    source_paths = args.reviews, args.requests
    await_all(
        refresh.serve_newest(spark, args.model, args.requests, args.target, options),
        refresh.learn_from_reviews(
            spark, args.model, *source_paths, options, _build_svm_settings(args), labels
        ),
    )


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query over a data folder."""
    query = get_named_queries()[args.name]
    if args.output:
        check_no_path_overlap(spark, [args.data_dir], [args.output])
        write_table(query(spark, args.data_dir), args.output)
        return
    result_df = scratch.materialize(query(spark, args.data_dir))
    result_df.show(PREVIEW_ROWS, truncate=False)
    print(f"{result_df.count()} rows in all; --output writes them to a table")


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = ArgumentParser(prog="tagloom", description=tagloom.__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    dense_options = _make_svm_options_adder(DEFAULT_SETTINGS)
    sparse_options = _make_svm_options_adder(SPARSE_SETTINGS)

    def add_command(
        usage: str, handler: Callable, *option_groups: Callable[[ArgumentParser], None]
    ) -> None:
        name, *arguments = usage.split()
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        for argument in arguments:
            subparser.add_argument(argument)
        for add_options in option_groups:
            add_options(subparser)

    add_command("prepare messages categories target", _prepare, _delivery_options)
    add_command("merge messages categories stored target", _merge, _delivery_options)
    add_command("profile stored output", _profile, _profile_options)
    add_command("export stored target", _export)
    tuning_options = _grid_options, _split_options
    add_command(
        "train stored model", _train, _feature_options, *tuning_options, _report_options
    )
    add_command(
        "fit stored model", _fit, _feature_options, dense_options, _report_options
    )
    add_command("resume stored start model", _resume, dense_options, _report_options)
    holdout_options = _split_options, _report_options
    add_command(
        "challenge stored current serving", _challenge, sparse_options, *holdout_options
    )
    add_command("calibrate stored current model", _calibrate, *holdout_options)
    curve_options = _feature_options, dense_options, _split_options, _share_options
    add_command("learning-curve stored target", _learning_curve, *curve_options)
    add_command("probabilities stored current requests model target", _probabilities)
    add_command("evaluate model stored target", _evaluate)
    add_command("classify model requests target", _classify)
    add_command("ask model message", _ask)
    run_all_options = (
        _delivery_options,
        _feature_options,
        sparse_options,
        _run_all_options,
    )
    add_command(
        "run-all messages categories requests output", _run_all, *run_all_options
    )
    add_command("stream-answers model source target", _stream_answers, _stream_options)
    add_command("stream-hours model source target", _stream_hours, _stream_options)
    add_command("stream-senders model source target", _stream_senders, _stream_options)
    labelled_stream_options = _stream_options, _label_options
    add_command(
        "stream-prepare messages categories target",
        _stream_prepare,
        *labelled_stream_options,
        _hot_id_options,
    )
    add_command(
        "stream-profile source target", _stream_profile, *labelled_stream_options
    )
    add_command(
        "stream-reviews source target", _stream_reviews, *labelled_stream_options
    )
    add_command(
        "stream-refresh model requests reviews target",
        _stream_refresh,
        *labelled_stream_options,
        sparse_options,
    )
    add_command("query data_dir", _query, _query_options)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tagloom").setLevel(logging.INFO)
    settings = LAUNCH_SETTINGS | dict(
        setting.partition("=")[::2] for setting in args.conf
    )
    try:
        args.run(build_session(f"tagloom {args.command}", settings=settings), args)
    except (ModelError, schema.InputError, FileExistsError) as error:
        parser.exit(1, f"tagloom {args.command}: {error}\n")
