"""Command-line interface with one subcommand per job.

Each subcommand is implemented as a function. Its docstring is the help text, and its parameters after the first are
its positional arguments.
"""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from liftline import queries
from liftline.operators.summaries import arm_summary, split_rates
from liftline.plans import evaluate as evaluation
from liftline.plans import explore as exploration
from liftline.plans import maintain, target
from liftline.plans import prepare as preparation
from liftline.plans import train as training
from liftline.plans.study import run_study
from liftline.runtime import build_session
from liftline.settings import Settings
from liftline.sources import csv_exports
from liftline.sources.experiment import get_source_fingerprint, load_experiment
from liftline.sources.store import Store
from liftline.streaming import outcomes as outcome_streams
from liftline.streaming import prospects as prospect_streams
from liftline.streaming import sources
from liftline.streaming import units as unit_streams
from liftline.streaming.sinks import await_all_queries

MAX_DISPLAY_ROWS = 50


@dataclass
class Run:
    """The Spark session, parsed options and I/O helpers shared by all subcommands."""

    spark: SparkSession
    options: argparse.Namespace

    @cached_property
    def settings(self) -> Settings:
        path = self.options.settings
        return (
            Settings.from_dict(json.loads(path.read_text(encoding="utf-8")))
            if path
            else Settings()
        )

    @cached_property
    def store(self) -> Store:
        return Store(self.spark, self.options.output)

    def units(self, path: str) -> DataFrame:
        """Load all units of an experiment, ignoring ``subsample_size``."""
        return load_experiment(
            self.spark,
            path,
            replace(self.settings, subsample_size=None),
            self.options.format,
        )

    def study_units(self, path: str) -> DataFrame:
        """Load the units used to fit models, subsampled if configured."""
        return load_experiment(self.spark, path, self.settings, self.options.format)

    def table(self, path: str) -> DataFrame:
        return self.spark.read.parquet(path)


def summarize(run: Run, experiment: str) -> DataFrame:
    """Validate an experiment's schema, and report its size and rates overall and per arm."""
    return run.store.write(
        "arm_summary", arm_summary(run.units(experiment), run.settings.roles)
    )


def load_csv(run: Run, folder: str) -> DataFrame:
    """Load new CSV exports from a folder, quarantining incomplete files and malformed lines."""
    lines_df = csv_exports.read_lines(run.spark, folder, loaded_into=run.store)
    return csv_exports.load_exports(lines_df, run.store, run.settings.roles)


def explore(run: Run, experiment: str) -> DataFrame:
    """Profile an experiment: balance, positivity, class imbalance, correlations and quartile uplift."""
    return exploration.explore(run.study_units(experiment), run.store, run.settings)


def prepare(run: Run, experiment: str) -> DataFrame:
    """Validate, split and transform an experiment."""
    source_fingerprint = get_source_fingerprint(
        run.spark, experiment, run.options.format
    )
    splits_df = preparation.prepare(
        run.study_units(experiment), run.store, run.settings, source_fingerprint
    )
    return split_rates(splits_df, "split", run.settings.roles)


def train(run: Run) -> DataFrame:
    """Fit and save the effect models on the prepared splits: the four standard ones, or those in the settings."""
    return training.train(run.store, run.settings)


def evaluate(run: Run) -> DataFrame:
    """Rank the trained models by their Qini curves on the test split."""
    return evaluation.evaluate_models(run.store, run.settings).orderBy("model_rank")


def evaluate_scores(run: Run, scores: str, experiment: str) -> DataFrame:
    """Rank external models by the Qini curves of their precomputed scores."""
    leaderboard = evaluation.evaluate_scores(
        run.table(scores), run.units(experiment), run.store, run.settings
    )
    return leaderboard.orderBy("model_rank")


def score(run: Run, prospects: str) -> DataFrame:
    """Score prospects with every trained model."""
    return target.score_prospects(run.table(prospects), run.store, run.settings)


def compare_strategies(run: Run, scores: str) -> DataFrame:
    """Rank effect-based, response-based and random targeting by their return on the budget."""
    return target.compare_strategies(
        run.table(scores), [run.settings.policy], run.store
    ).orderBy("roi_rank")


def study(run: Run, experiment: str, prospects: str) -> DataFrame:
    """Run the full pipeline from raw experiment to contact list, resuming after the last completed stage."""
    contacts = run_study(
        run.spark,
        experiment,
        prospects,
        run.store.root,
        run.settings,
        file_format=run.options.format,
    )
    return contacts.orderBy("list_rank")


def merge_outcomes(run: Run, reports: str, experiment: str) -> DataFrame:
    """Merge late-arriving outcome reports into a copy of the experiment."""
    merged_df = maintain.merge_outcome_reports(
        run.table(reports), run.units(experiment), run.store, run.settings.roles
    )
    return arm_summary(merged_df, run.settings.roles)


def merge_scores(run: Run, updates: str, scores: str) -> DataFrame:
    """Merge rescored and withdrawn prospects into a copy of the score table."""
    if not run.store.has(maintain.SCORES):
        maintain.store_scores(run.table(scores), run.store)
    return maintain.merge_score_updates(run.table(updates), run.store)


def stream_units(run: Run, arrivals: str) -> DataFrame:
    """Validate and store incoming units, and track each campaign's daily effect."""
    roles = run.settings.roles
    interval = run.options.interval
    stream = sources.read_stream(run.spark, arrivals, sources.units_schema(roles))
    ingest_queries = unit_streams.start_ingest(stream, run.store, roles, interval)
    await_all_queries(
        *ingest_queries,
        unit_streams.start_daily_counts(stream, run.store, roles, interval),
    )
    return unit_streams.ingest_counts(run.store)


def stream_outcomes(run: Run, arrivals: str, experiment: str) -> DataFrame:
    """Attribute incoming outcome reports to the units of an experiment."""
    roles = run.settings.roles
    interval = run.options.interval
    stream = sources.read_stream(run.spark, arrivals, sources.reports_schema(roles))
    await_all_queries(
        outcome_streams.start_attribution(
            stream, run.units(experiment), run.store, roles, interval
        )
    )
    return outcome_streams.attributions(run.store, roles)


def stream_list(run: Run, arrivals: str, scores: str) -> DataFrame:
    """Keep the budget-constrained contact list up to date as score updates arrive."""
    policy = run.settings.policy
    interval = run.options.interval
    stream = sources.read_stream(run.spark, arrivals, sources.SCORE_UPDATES_SCHEMA)
    await_all_queries(
        prospect_streams.start_target_list(
            stream, run.table(scores), policy, run.store, interval
        )
    )
    return prospect_streams.target_list(run.store).orderBy("list_rank")


def stream_decisions(run: Run, arrivals: str, model: str) -> DataFrame:
    """Score incoming prospects with the named trained model, and decide on arrival whether a contact is profitable."""
    store = run.store
    policy = run.settings.policy
    interval = run.options.interval
    transform, models = training.scoring_kit(store, [model])
    stream = sources.read_stream(
        run.spark, arrivals, sources.prospects_schema(run.settings.roles)
    )
    await_all_queries(
        prospect_streams.start_decisions(
            stream, transform, models[model], policy, store, interval
        )
    )
    return prospect_streams.decisions(store)


def query(run: Run, name: str, data_dir: str) -> DataFrame:
    """Run a predefined query with its default settings on a folder containing the standard tables."""
    catalog = queries.catalog()
    if name not in catalog:
        raise SystemExit(
            f"There is no query {name}. Choose from: {', '.join(sorted(catalog))}"
        )
    return run.store.write(name, catalog[name](run.spark, data_dir))


BATCH_COMMANDS = (
    summarize,
    load_csv,
    explore,
    prepare,
    train,
    evaluate,
    evaluate_scores,
    score,
    compare_strategies,
    study,
    merge_outcomes,
    merge_scores,
    query,
)
STREAM_COMMANDS = (stream_units, stream_outcomes, stream_list, stream_decisions)


def _get_positional_args(command: Callable[..., DataFrame]) -> list[str]:
    return list(inspect.signature(command).parameters)[1:]


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "liftline", description="Treatment-effect analytics for randomised experiments."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in (*BATCH_COMMANDS, *STREAM_COMMANDS):
        name = command.__name__.replace("_", "-")
        help_text = command.__doc__
        sub = subparsers.add_parser(name, help=help_text, description=help_text)
        sub.set_defaults(command=command)
        for arg_name in _get_positional_args(command):
            sub.add_argument(arg_name)
        sub.add_argument(
            "--output",
            required=True,
            help="the folder that holds this study's tables and models",
        )
        sub.add_argument(
            "--settings",
            type=Path,
            help="a JSON file with column roles, model parameters and budget",
        )
        if "experiment" in _get_positional_args(command):
            sub.add_argument(
                "--format",
                default="parquet",
                help="of the experiment: parquet, csv, orc or exports",
            )
        if command in STREAM_COMMANDS:
            sub.add_argument(
                "--interval",
                help="keep looking for new files this often, such as '1 minute'",
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one subcommand and show the first rows of its result."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("liftline").setLevel(logging.INFO)
    command_args = [
        getattr(options, name) for name in _get_positional_args(options.command)
    ]
    options.command(Run(build_session(), options), *command_args).show(
        MAX_DISPLAY_ROWS, truncate=False
    )
