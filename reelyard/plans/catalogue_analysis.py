"""Catalogue analysis job: reads five CSV folders and writes the audits, the cleaned table and all reports."""

from pyspark.sql import DataFrame, SparkSession

from reelyard.catalogue import audits, reports, statistics
from reelyard.catalogue.cleaning import clean_movies
from reelyard.concurrency import map_concurrently
from reelyard.operators.profiling import table_inventory
from reelyard.sources import schemas
from reelyard.sources.csv_files import read_csv
from reelyard.sources.scratch import materialize, scratch_scope
from reelyard.sources.store import Snapshot, TableStore

INPUT_SCHEMAS = schemas.DECLARED_SCHEMAS | {"metadata": schemas.RAW_METADATA}

# Audits computed from the raw catalogue, keyed by output name.
DUPLICATE_AUDITS = {
    "duplicate_groups": audits.duplicate_groups,
    "duplicate_row_total": audits.duplicate_row_total,
}

# Reports computed from the stored cleaned table, keyed by output name.
REPORTS = {
    "histograms": statistics.histograms,
    "runtime_density": statistics.runtime_density,
    "numeric_summary": statistics.numeric_summary,
    "correlation_matrix": statistics.correlation_matrix,
    "top_voted": reports.top_voted,
    "top_budget": reports.top_budget,
    "top_revenue": reports.top_revenue,
    "top_flops": reports.top_flops,
    "movies_per_year": reports.movies_per_year,
    "movies_per_country": reports.movies_per_country,
    "top_countries": reports.top_countries,
    "movies_per_collection": reports.movies_per_collection,
    "top_collections": reports.top_collections,
    "genre_counts": reports.genre_counts,
}


def analyse_catalogue(
    spark: SparkSession, input_dir: str, output_dir: str, max_keys: int | None = None
) -> Snapshot:
    """Read one CSV subfolder per dataset and commit all outputs as a single version of the output folder.

    The CSV files are parsed once, and only the catalogue is materialized. Reports read the stored cleaned table, so
    they all see the same rows. Set ``max_keys`` to fail if the collections have more distinct keys than that limit.
    """

    def read_dataset(name: str) -> DataFrame:
        schema = INPUT_SCHEMAS[name]
        df = read_csv(
            spark,
            f"{input_dir}/{name}",
            schema,
            schemas.has_string_fields(schema),
            lossless=True,
        )
        return materialize(df, name) if name == "metadata" else df

    def write_audits() -> None:
        inventory, missing_counts = audits.compute_inventory_and_missing_counts(
            datasets
        )
        outputs = {"table_inventory": inventory, "missing_counts": missing_counts}
        outputs |= {
            name: audit_fn(datasets["metadata"])
            for name, audit_fn in DUPLICATE_AUDITS.items()
        }
        map_concurrently(spark, lambda name: txn.write(name, outputs[name]), outputs)

    def write_reports() -> None:
        movies = txn.write(
            "clean_movies", clean_movies(datasets["metadata"], max_keys=max_keys)
        )
        map_concurrently(
            spark, lambda name: txn.write(name, REPORTS[name](movies)), REPORTS
        )

    store = TableStore(spark, output_dir)
    with scratch_scope(), store.commit() as txn:
        datasets = dict(
            zip(INPUT_SCHEMAS, map_concurrently(spark, read_dataset, INPUT_SCHEMAS))
        )
        map_concurrently(spark, lambda step: step(), [write_audits, write_reports])
    return store.snapshot()


def count_output_rows(snapshot: Snapshot) -> DataFrame:
    """Return the ``output_name`` and ``row_count`` of each table in the snapshot."""
    inventory = table_inventory(
        {name: snapshot.read(name) for name in snapshot.names()}
    )
    return inventory.select("file_name", "row_count").toDF("output_name", "row_count")
