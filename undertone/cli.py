"""Command-line interface to study or score CSV files, or run a job on a directory of tables."""

import argparse
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from undertone.jobs import JOBS, Job, accepts_output_dir, get_job_summary
from undertone.plans.models import ModelStore, score_records
from undertone.plans.study import Study
from undertone.session import build_session
from undertone.settings import (
    CLASSIFIER_TOPICS,
    DEFAULT_GRID,
    SWEEP_TOPICS,
    TUNING_GRID,
    SplitSettings,
    TopicSettings,
)
from undertone.sources.csv_files import (
    DOUBLED,
    CsvInput,
    CsvLayout,
    read_header,
    read_records,
)
from undertone.sources.results import ResultFolder
from undertone.sources.word_lists import english_lexicon, english_stop_words

MAX_PRINTED_SCORES = 1000


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> None:
    """Run the command in ``argv`` (default: the process arguments) with the given job registry."""
    options = _build_parser(jobs).parse_args(argv)
    if options.command == "jobs":
        for name, job in jobs.items():
            print(f"{name:26}{get_job_summary(job)}")
    else:
        options.action(build_session(options.master), options)


def _run_study(spark: SparkSession, options: argparse.Namespace) -> None:
    inputs, layout = _resolve_inputs(spark, options)
    study = Study(
        **_load_word_lists(spark, options),
        layout=layout,
        topic_counts=options.topics,
        classifier_topics=options.classifier_topics,
        topic_settings=TopicSettings(iterations=options.iterations, seed=options.seed),
        grid=TUNING_GRID if options.tune else DEFAULT_GRID,
        split=SplitSettings(options.train_share, options.folds, options.seed),
    )
    scores = study.run(inputs, options.output)
    scores.orderBy("corpus", "feature_set").show(MAX_PRINTED_SCORES, truncate=False)


def _score_files(spark: SparkSession, options: argparse.Namespace) -> None:
    inputs, layout = _resolve_inputs(spark, options)
    results = ResultFolder(options.output, whole_tables=True)
    records = read_records(spark, inputs, layout)
    store = ModelStore(spark, options.models)
    scored = score_records(
        store, records, results, layout=layout, **_load_word_lists(spark, options)
    )
    results.write("predictions", scored)


def _resolve_inputs(
    spark: SparkSession, options: argparse.Namespace
) -> tuple[dict, CsvLayout]:
    """Return the CSV input per corpus and a shared layout from the first corpus's header."""
    escapes = dict(options.escape)
    inputs = {
        name: CsvInput(path, escapes.pop(name, DOUBLED))
        for name, path in options.corpus
    }
    if escapes:
        raise SystemExit(
            f"--escape names corpora that were not given: {sorted(escapes)}"
        )
    first_input = next(iter(inputs.values()))
    header = read_header(spark, first_input.location, first_input.escape)
    return inputs, CsvLayout(header, options.text_column, options.id_column)


def _load_word_lists(
    spark: SparkSession, options: argparse.Namespace
) -> dict[str, DataFrame]:
    read = spark.read.parquet
    return {
        "lexicon": read(options.lexicon) if options.lexicon else english_lexicon(spark),
        "stop_words": (
            read(options.stop_words)
            if options.stop_words
            else english_stop_words(spark)
        ),
    }


def _run_job(
    jobs: Mapping[str, Job], spark: SparkSession, options: argparse.Namespace
) -> None:
    job = jobs[options.job]
    directories = (
        [options.data, options.output] if accepts_output_dir(job) else [options.data]
    )
    result = job(spark, *directories)
    if options.output:
        result.write.mode("overwrite").parquet(f"{options.output}/result")
    else:
        result.show()


def _parse_name_value(argument: str) -> tuple[str, str]:
    name, _, value = argument.partition("=")
    if not name or not value:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {argument!r}")
    return name, value


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="undertone", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default that of the deployment"
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("jobs", help="list the jobs")

    run = commands.add_parser("run", help="run a job on a folder of tables")
    run.set_defaults(action=partial(_run_job, jobs))
    run.add_argument("job", choices=jobs, metavar="JOB", help="a name listed by 'jobs'")
    run.add_argument(
        "--data", required=True, help="folder with the <table>.parquet inputs"
    )
    run.add_argument(
        "--output", help="folder for the result; without it the first rows are shown"
    )

    study = commands.add_parser(
        "study", help="find out whether topics help to classify sentiment"
    )
    study.set_defaults(action=_run_study)
    _add_file_arguments(study)
    study.add_argument(
        "--output", required=True, help="folder for models, reports and scores"
    )
    study.add_argument(
        "--topics", type=int, nargs="+", default=SWEEP_TOPICS, metavar="K"
    )
    study.add_argument(
        "--classifier-topics", type=int, default=CLASSIFIER_TOPICS, metavar="K"
    )
    study.add_argument("--iterations", type=int, default=TopicSettings.iterations)
    study.add_argument("--train-share", type=float, default=SplitSettings.train_share)
    study.add_argument("--folds", type=int, default=SplitSettings.folds)
    study.add_argument(
        "--seed", type=int, default=TopicSettings.seed, help="of topics and split"
    )
    study.add_argument(
        "--tune", action="store_true", help="try twelve classifier settings"
    )

    score = commands.add_parser(
        "score", help="score new CSV files with the models of a study"
    )
    score.set_defaults(action=_score_files)
    _add_file_arguments(score)
    score.add_argument(
        "--models", required=True, help="the folder 'models' in a study's output"
    )
    score.add_argument(
        "--output", required=True, help="folder for predictions and quarantine"
    )
    return parser


def _add_file_arguments(parser: argparse.ArgumentParser) -> None:
    add_corpus_argument = partial(
        parser.add_argument, action="append", type=_parse_name_value
    )
    add_corpus_argument(
        "--corpus",
        required=True,
        metavar="NAME=LOCATION",
        help="a corpus and its CSV file or folder; give it once per corpus",
    )
    add_corpus_argument(
        "--escape",
        default=[],
        metavar="NAME=CHARACTER",
        help="what stands before a quote inside a corpus's fields; default: another quote",
    )
    parser.add_argument("--text-column", default="tweet", help="default: %(default)s")
    parser.add_argument(
        "--id-column", help="column of whole numbers; default: a hash of the text"
    )
    parser.add_argument("--lexicon", help="Parquet table (word, polarity, intensity)")
    parser.add_argument("--stop-words", help="Parquet table (list_name, word)")
