"""Command-line interface with one subcommand per job. Run ``python -m reelmill --help``."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from reelmill.folders import materialize, write_parquet
from reelmill.learning.training import DEEP, RECIPES
from reelmill.operators.stacking import create_small_dataframe
from reelmill.plans import (
    apply,
    deliveries,
    end_to_end,
    increments,
    learn,
    load,
    merge,
    parse,
    prepare,
    profile,
    publish,
    report,
    tune,
)
from reelmill.queries import (
    learning,
    listing,
    loading,
    preparation,
    profiles,
    reports,
    streams,
)
from reelmill.session import build_session
from reelmill.sources.database import SETTINGS_PREFIX, Database
from reelmill.sources.deliveries import read_delivery_folders
from reelmill.sources.feature_file import load_feature_file
from reelmill.sources.inputs import read_input, read_staged
from reelmill.sources.listing_files import read_binary_files, read_listing_folder
from reelmill.sources.models import read_models
from reelmill.sources.strict_csv import MalformedCsv
from reelmill.sources.tables import TableSet, open_catalog
from reelmill.streaming.from_folder import FolderStreams

log = logging.getLogger(__name__)

QUERIES = {
    name: query
    for module in (listing, loading, reports, preparation, profiles, learning, streams)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
STREAMING_JOBS = {
    name: job
    for name, job in inspect.getmembers(FolderStreams, inspect.isfunction)
    if not name.startswith("_")
}


def _open_loaded_catalog(spark: SparkSession, folder: str) -> TableSet:
    catalog = open_catalog(spark, folder)
    if not catalog.version:
        raise FileNotFoundError(f"no catalogue was loaded under {folder}")
    return catalog


def _open_database(spark: SparkSession) -> Database:
    database = Database.from_session(spark)
    if database is None:
        raise ValueError(f"set {SETTINGS_PREFIX}url to the database's JDBC URL")
    return database


def _read_catalog_tables(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    catalog = _open_loaded_catalog(spark, folder)
    return catalog.read("movies"), catalog.read("episodes")


def parse_command(spark: SparkSession, listing_path: str, output: str) -> DataFrame:
    """Parse a listing file or folder into movie and episode CSV folders."""
    return parse.parse_listing_folder(spark, listing_path, output)


def load_command(
    spark: SparkSession, movies_csv: str, episodes_csv: str, catalog: str
) -> DataFrame:
    """Overwrite a catalogue with a pair of CSV files if they satisfy its constraints, then verify it."""
    return load.load_csv_files(spark, movies_csv, episodes_csv, catalog)


def load_deliveries_command(
    spark: SparkSession, delivered: str, output: str
) -> DataFrame:
    """Load each valid pair of CSV files from the delivery_id=<n> subfolders and reject the invalid ones."""
    return deliveries.load_deliveries(read_delivery_folders(spark, delivered), output)


def merge_deliveries_command(
    spark: SparkSession, delivered: str, catalog: str
) -> DataFrame:
    """Overwrite a catalogue with all valid CSV pairs from the delivery_id=<n> subfolders, assigning new ids."""
    return merge.merge_deliveries(read_delivery_folders(spark, delivered), catalog)


def load_staged_command(spark: SparkSession, data_dir: str, catalog: str) -> DataFrame:
    """Overwrite a catalogue with the valid staged rows and quarantine the invalid ones."""
    return (
        load.load_with_quarantine(*read_staged(spark, data_dir), catalog)
        .groupBy("table_name", "outcome")
        .count()
    )


def append_staged_command(
    spark: SparkSession, data_dir: str, catalog: str
) -> DataFrame:
    """Append staged rows with new ids to a catalogue, then verify it."""
    increments.append_new_rows(
        _open_loaded_catalog(spark, catalog), *read_staged(spark, data_dir)
    )
    return load.build_verification_report(*_read_catalog_tables(spark, catalog))


def upsert_staged_command(
    spark: SparkSession, data_dir: str, catalog: str
) -> DataFrame:
    """Upsert the latest version of each staged episode into a catalogue."""
    merged_df = increments.upsert_episodes(
        _open_loaded_catalog(spark, catalog),
        read_input(spark, data_dir, "staged_episodes"),
    )
    return merged_df.groupBy("change").count()


def append_listing_command(
    spark: SparkSession, listing_path: str, catalog: str, name: str
) -> DataFrame:
    """Parse a listing and append it to a catalogue, using the given name as an idempotency key."""
    lines = read_listing_folder(spark, listing_path).lines
    return increments.append_listing(_open_loaded_catalog(spark, catalog), lines, name)


def publish_command(spark: SparkSession, catalog: str) -> DataFrame:
    """Publish a catalogue to the database configured by spark.reelmill.jdbc.*, then verify the published tables."""
    database = _open_database(spark)
    publish.publish_catalog(database, *_read_catalog_tables(spark, catalog))
    return load.build_verification_report(*publish.read_published(database))


def fetch_command(spark: SparkSession, catalog: str) -> DataFrame:
    """Overwrite a catalogue with the JDBC movie and episode tables if they satisfy its constraints, then verify it."""
    load.replace_catalog(
        open_catalog(spark, catalog),
        *map(materialize, publish.scan_published(_open_database(spark))),
    )
    return load.build_verification_report(*_read_catalog_tables(spark, catalog))


def superseded_command(
    spark: SparkSession, tables: str, keep_versions: int = 2
) -> DataFrame:
    """List the folders of a catalogue or stream output that its latest versions no longer need. Deletes nothing."""
    paths = TableSet(spark, tables, {}).superseded(keep_versions)
    return create_small_dataframe(spark, [[path] for path in paths], "folder string")


def report_command(spark: SparkSession, catalog: str, output: str) -> DataFrame:
    """Export the seven catalogue reports as CSV folders."""
    return report.run_reports(*_read_catalog_tables(spark, catalog), output).orderBy(
        "position", "report"
    )


def sql_command(
    spark: SparkSession, catalog: str, text: str, parameters: str = "{}"
) -> DataFrame:
    """Run SQL against a catalogue's movies and episodes, binding :name parameters from a JSON object."""
    tables = dict(zip(("movies", "episodes"), _read_catalog_tables(spark, catalog)))
    return report.run_sql(spark, text, tables, json.loads(parameters))


def prepare_command(
    spark: SparkSession,
    catalog: str,
    output: str,
    episode_year: str = "listed",
    number_format: str = "strict",
) -> DataFrame:
    """Write a catalogue's feature file. A parsed listing needs --episode-year aired --number-format any."""
    options = {"episode_year": episode_year, "number_format": number_format}
    return prepare.prepare_features(
        *_read_catalog_tables(spark, catalog), output, **options
    )


def profile_command(spark: SparkSession, features_csv: str, output: str) -> DataFrame:
    """Export the statistics, histogram, density curve and samples of a feature file's label."""
    tables = profile.label_reports(load_feature_file(spark, features_csv))
    report.export_reports(tables, output)
    return tables["label_profile"]


def train_command(
    spark: SparkSession,
    features_csv: str,
    output: str,
    network: str = DEEP.name,
    exclude: str = "",
    test_share: float = 0.2,
    seed: int = 42,
    epochs: int = 25,
    batch_size: int = 32,
    shard_rows: int = DEEP.shard_rows,
) -> DataFrame:
    """Train, evaluate and save the deep or small network, omitting the comma-separated columns in --exclude."""
    recipe = replace(RECIPES[network], shard_rows=shard_rows)
    excluded_columns = exclude.split(",") if exclude else ()
    options = {
        "test_share": test_share,
        "seed": seed,
        "epochs": epochs,
        "batch_size": batch_size,
    }
    learn.train_from_csv(
        spark, features_csv, output, recipe, excluded_columns, **options
    )
    return spark.read.parquet(f"{output}/metrics")


def tune_command(
    spark: SparkSession,
    features_csv: str,
    output: str,
    candidates: str,
    test_share: float = 0.2,
    seed: int = 42,
) -> DataFrame:
    """Tune the deep network over pairs of max epochs and batch size (e.g. 25x32,10x128) and save the best model."""
    parsed_candidates = [
        tune.Candidate(*map(int, pair.split("x"))) for pair in candidates.split(",")
    ]
    return tune.tune_age_model(
        load_feature_file(spark, features_csv),
        output,
        parsed_candidates,
        test_share,
        seed,
    )


def score_command(
    spark: SparkSession, features_csv: str, models: str, output: str
) -> DataFrame:
    """Score a feature file with every model in a saved table and write the predictions."""
    return apply.store_predictions(
        load_feature_file(spark, features_csv), read_models(spark, models), output
    )


def all_stages_command(
    spark: SparkSession, listing_path: str, output: str
) -> DataFrame:
    """Run the parse, load, report, prepare and train stages. Rerun to resume after an interruption."""
    files_df = read_binary_files(spark, listing_path).drop("content")
    return end_to_end.run_pipeline(
        files_df, lambda: read_listing_folder(spark, listing_path), output
    )


def stream_command(
    spark: SparkSession, name: str, data_dir: str, output: str, interval: str = ""
) -> DataFrame:
    """Run a streaming job on the input available in a folder. Set --interval (e.g. '1 minute') to keep it running."""
    if name not in STREAMING_JOBS:
        raise ValueError(
            f"there is no stream {name!r}; choose from {', '.join(STREAMING_JOBS)}"
        )
    job = STREAMING_JOBS[name](FolderStreams(spark, data_dir, output))
    if not interval:
        return job.catch_up()
    job.keep_running(interval).awaitTermination()
    return job.result()


def query_command(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a named query from reelmill.queries against a folder of input tables."""
    if name not in QUERIES:
        raise ValueError(
            f"there is no query {name!r}; choose from {', '.join(sorted(QUERIES))}"
        )
    return QUERIES[name](spark, data_dir)


COMMANDS: dict[str, Callable[..., DataFrame]] = {
    "parse": parse_command,
    "load": load_command,
    "load-deliveries": load_deliveries_command,
    "merge-deliveries": merge_deliveries_command,
    "load-staged": load_staged_command,
    "append-staged": append_staged_command,
    "upsert-staged": upsert_staged_command,
    "append-listing": append_listing_command,
    "publish": publish_command,
    "fetch": fetch_command,
    "superseded": superseded_command,
    "report": report_command,
    "sql": sql_command,
    "prepare": prepare_command,
    "profile": profile_command,
    "train": train_command,
    "tune": tune_command,
    "score": score_command,
    "all-stages": all_stages_command,
    "stream": stream_command,
    "query": query_command,
}


def _build_parser() -> argparse.ArgumentParser:
    """Build the parser from the command signatures: required parameters are positional, the rest are options."""
    parser = argparse.ArgumentParser(
        prog="reelmill", description="Spark jobs for a film and TV catalogue."
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit, or local"
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows of the result to print",
    )
    parser.add_argument(
        "--save", metavar="FOLDER", help="a new folder for the whole result, as Parquet"
    )
    subcommands = parser.add_subparsers(
        dest="command", required=True, metavar="command"
    )
    for name, command in COMMANDS.items():
        subparser = subcommands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        for param in list(inspect.signature(command).parameters.values())[1:]:
            if param.default is param.empty:
                subparser.add_argument(param.name)
            else:
                option = f"--{param.name.replace('_', '-')}"
                default = param.default
                subparser.add_argument(
                    option,
                    type=type(default),
                    default=default,
                    help="default: %(default)r",
                )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI. Return exit code 1 on a constraint violation or malformed CSV; other errors propagate."""
    args = vars(_build_parser().parse_args(argv))
    master, show_rows, save_path, command = (
        args.pop(name) for name in ("master", "show", "save", "command")
    )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("reelmill").setLevel(logging.INFO)
    try:
        result_df = COMMANDS[command](build_session(master), **args)
    except (load.LoadRefused, MalformedCsv) as error:
        log.error("nothing was loaded: %s", error)
        return 1
    (
        write_parquet(result_df, save_path, overwrite=False) if save_path else result_df
    ).show(show_rows, truncate=60)
    return 0
