"""The command line: ``python -m reelyard <job> ...``, or the same arguments through ``spark-submit``."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from reelyard.catalogue import history
from reelyard.plans import (
    catalogue_analysis,
    publishing,
    recommender_run,
    warehouse_build,
)
from reelyard.ratings import bursts
from reelyard.recommender import related
from reelyard.recommender.model import AlsSettings
from reelyard.sources import schemas
from reelyard.sources.catalog import DEFAULT_DATABASE
from reelyard.sources.csv_files import read_records
from reelyard.sources.store import TableStore
from reelyard.streaming import ingest
from reelyard.warehouse import deliveries

Job = Callable[[SparkSession, argparse.Namespace], DataFrame]

_INPUT_HELP = f"folder with one subfolder of CSV files for each of: {', '.join(schemas.DECLARED_SCHEMAS)}"
_OUTPUT_HELP = "folder in which the outputs are published"
_METADATA_HELP = "catalog table of the raw catalogue"
_RATINGS_HELP = "catalog table of ratings"


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job in the session that the environment configures, and print a summary of its result."""
    args = _build_parser().parse_args(argv)
    spark = SparkSession.builder.appName("reelyard").getOrCreate()
    args.job(spark, args).show(truncate=False)


def analyse_catalogue(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Audit and clean the catalogue, and store every report."""
    outputs = catalogue_analysis.analyse_catalogue(
        spark, args.input, args.output, args.max_keys
    )
    return catalogue_analysis.count_output_rows(outputs)


def check_delivery(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load the good records of a delivery and quarantine the bad ones."""
    store = TableStore(spark, args.output)
    deliveries.load_delivery(store, read_records(spark, _get_dataset_paths(args.input)))
    return (
        store.read(deliveries.QUARANTINE)
        .groupBy("dataset", "reason")
        .count()
        .orderBy("dataset", "reason")
    )


def build_warehouse(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Register the five datasets as tables and store the wide table all_info."""
    all_info = warehouse_build.build_warehouse(
        spark, _get_dataset_paths(args.input), args.database, args.format
    )
    return all_info.groupBy().count()


def run_recommender(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Train and test the model, and store it with the lists of all users and movies."""
    settings = AlsSettings(args.rank, args.iterations, args.regularization, args.seed)
    return recommender_run.summarize_run(
        recommender_run.run_recommender(spark, args.table, args.output, settings)
    )


def publish_recommendations(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Go from rating files to published lists, resuming after the last finished stage."""
    return (
        publishing.recommend_from_files(spark, args.ratings, args.output, args.database)
        .groupBy()
        .count()
    )


def screen_ratings(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Quarantine the votes that single-movie accounts cast in bursts, and store the rest for training."""
    rule = bursts.BurstRule(args.min_ratings, args.factor, args.prior_days)
    outputs = bursts.screen_ratings(
        TableStore(spark, args.output), spark.table(args.ratings), rule
    )
    return outputs.read(bursts.BURSTS_TABLE).orderBy("suspect_count", ascending=False)


def build_history(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Store every version of the catalogue's records, and each rating with the version that was valid for it."""
    inputs = map(spark.table, (args.metadata, args.updates, args.ratings, args.links))
    return (
        history.publish_history(TableStore(spark, args.output), *inputs)
        .read(history.HISTORY_TABLE)
        .groupBy()
        .count()
    )


def relate_titles(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Store each movie's most related titles by keywords, cast and crew."""
    inputs = map(spark.table, (args.metadata, args.keywords, args.credits))
    return (
        related.publish_related_titles(
            TableStore(spark, args.output), *inputs, args.length
        )
        .groupBy()
        .count()
    )


def load_rating_files(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Append the rating files that have landed in a folder to a table, each exactly once."""
    arriving = ingest.watch_rating_files(spark, args.ratings)
    ingest.load_into_table(
        arriving, args.table, args.checkpoint, args.interval
    ).awaitTermination()
    spark.catalog.refreshTable(args.table)
    return spark.table(args.table).groupBy().count()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="reelyard", description="Spark jobs for a film catalogue and its ratings."
    )
    commands = parser.add_subparsers(required=True, metavar="job")

    def command(job: Job, **positional: str) -> argparse.ArgumentParser:
        options = commands.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        options.set_defaults(job=job)
        for name, meaning in positional.items():
            options.add_argument(name, help=meaning)
        return options

    options = command(analyse_catalogue, input=_INPUT_HELP, output=_OUTPUT_HELP)
    options.add_argument(
        "--max-keys",
        type=int,
        help="fail if the collections have more different keys than this",
    )

    command(check_delivery, input=_INPUT_HELP, output=_OUTPUT_HELP)

    options = command(build_warehouse, input=_INPUT_HELP)
    options.add_argument("--database", default=DEFAULT_DATABASE)
    options.add_argument(
        "--format",
        default="csv",
        choices=["csv", "parquet", "orc"],
        help="format of all_info",
    )

    options = command(run_recommender, table=_RATINGS_HELP, output=_OUTPUT_HELP)
    options.add_argument("--rank", type=int, default=AlsSettings.rank)
    options.add_argument("--iterations", type=int, default=AlsSettings.max_iter)
    options.add_argument("--regularization", type=float, default=AlsSettings.reg)
    options.add_argument("--seed", type=int, default=AlsSettings.seed)

    options = command(
        publish_recommendations, ratings="folder of rating files", output=_OUTPUT_HELP
    )
    options.add_argument("--database", default=DEFAULT_DATABASE)

    options = command(screen_ratings, ratings=_RATINGS_HELP, output=_OUTPUT_HELP)
    options.add_argument(
        "--min-ratings", type=int, default=bursts.BurstRule.min_ratings
    )
    options.add_argument("--factor", type=int, default=bursts.BurstRule.factor)
    options.add_argument("--prior-days", type=int, default=bursts.BurstRule.prior_days)

    command(
        build_history,
        metadata=_METADATA_HELP,
        updates="catalog table of later scrapes",
        ratings=_RATINGS_HELP,
        links="catalog table of links",
        output=_OUTPUT_HELP,
    )

    options = command(
        relate_titles,
        metadata=_METADATA_HELP,
        keywords="catalog table of keywords",
        credits="catalog table of credits",
        output=_OUTPUT_HELP,
    )
    options.add_argument(
        "--length", type=int, default=related.DEFAULT_TOP_K, help="titles in each list"
    )

    options = command(
        load_rating_files,
        ratings="folder of rating files",
        table="table to extend",
        checkpoint="folder for progress",
    )
    options.add_argument(
        "--interval", help='keep watching at this interval, such as "1 minute"'
    )
    return parser


def _get_dataset_paths(root: str) -> dict[str, str]:
    return {name: f"{root}/{name}" for name in schemas.DECLARED_SCHEMAS}
