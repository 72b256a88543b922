"""A project of SQL models that read each other, built in the order of their references.

A model is one query. It names what it reads, tables and other models
alike, in braces: ``SELECT * FROM {zone_lookup}``. Settings of a build are
named parameters such as ``:test_rows``, and expressions that several
models share are SQL functions, defined once for the whole project.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from graphlib import CycleError, TopologicalSorter
from pathlib import Path
from string import Formatter

from pyspark.sql import DataFrame, SparkSession

from ridelake.functions import register_sql_functions
from ridelake.session import new_run_dir
from ridelake.sinks.tables import create_table_as, create_view
from ridelake.sources.catalog import declare_database, declare_table
from ridelake.sources.tables import GREEN, YELLOW, ZONES, SourceTables

#: The trip warehouse as SQL models; those in ``staging`` become views, those in ``core`` tables.
TRIP_MODELS = Path(__file__).parent / "models"


@dataclass(frozen=True)
class SqlModel:
    """A query and how its result is published: as a ``view`` of the session or a ``table`` of the catalog."""

    text: str
    materialized: str = "table"

    def reads(self) -> list[str]:
        return sorted({name for _, name, _, _ in Formatter().parse(self.text) if name is not None})


def load_models(folder: Path) -> dict[str, SqlModel]:
    """The models of a project folder, named for their files."""
    return {p.stem: SqlModel(p.read_text(), kind) for part, kind in (("staging", "view"), ("core", "table"))
            for p in sorted((folder / part).glob("*.sql"))}


def build_steps(models: Mapping[str, SqlModel], tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """The step of each model, in building order: 1 if it reads no model, else one after the last that it reads.

    Raises ``ValueError`` for a name that is neither a model nor a table,
    for one that is both, and for models that read each other in a circle.
    """
    both = sorted(set(models) & set(tables))
    if both:
        raise ValueError(f"both a model and a table: {', '.join(both)}")
    reads = {name: model.reads() for name, model in models.items()}
    unknown = sorted(f"{name} reads {r!r}" for name, rs in reads.items() for r in rs if r not in models and r not in tables)
    if unknown:
        raise ValueError(f"unknown names: {'; '.join(unknown)}")
    parents = {name: [r for r in rs if r in models] for name, rs in reads.items()}
    steps: dict[str, int] = {}
    try:
        for name in TopologicalSorter(parents).static_order():
            steps[name] = 1 + max((steps[p] for p in parents[name]), default=0)
    except CycleError as error:
        raise ValueError(f"models read each other in a circle: {' -> '.join(error.args[1])}") from None
    return steps


def build_project(spark: SparkSession, models: Mapping[str, SqlModel], tables: Mapping[str, DataFrame],
                  folder: str, database: str, variables: Mapping[str, object] | None = None) -> DataFrame:
    """Build every model and publish it under its name.

    Nothing is built unless all references hold. Each result is written
    once into ``folder``, views as well: several models and the row count
    read them, and would each compute them anew. Tables belong to
    ``database`` in Spark's catalog.

    Returns ``model, materialized, reads, step, rows``, one row per model.
    """
    steps = build_steps(models, tables)
    register_sql_functions(spark)
    declare_database(spark, database)
    known, report = dict(tables), []
    for name, step in steps.items():
        model, reads = models[name], models[name].reads()
        result = spark.sql(model.text, args=dict(variables or {}), **{r: known[r] for r in reads})
        stored = create_table_as(result, f"{folder}/{name}")
        known[name] = (create_view(stored, name) if model.materialized == "view"
                       else declare_table(spark, f"{database}.{name}", f"{folder}/{name}", stored.schema))
        report.append((name, model.materialized, ", ".join(reads), step, known[name].count()))
    return spark.createDataFrame(report, "model string, materialized string, reads string, step int, rows long")


def sql_model_project(spark: SparkSession, source_dir: str, test_rows: int | None = None) -> DataFrame:
    """Build the trip warehouse from its SQL models; ``test_rows`` caps each staging model for a test run."""
    src, run = SourceTables(spark, source_dir), new_run_dir(spark, "sql_model_project")
    return build_project(spark, load_models(TRIP_MODELS), {name: src.table(name) for name in (GREEN, YELLOW, ZONES)},
                         run, f"models_{run.rsplit('/', 1)[-1]}", {"test_rows": test_rows})
