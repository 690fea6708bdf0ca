"""Build and publish views and marts from the raw tables."""

from collections.abc import Mapping
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.models.catalog import RAW_TABLES, define_marts, define_views
from wickline.models.descriptions import MODEL_COMMENTS, with_column_comments
from wickline.session import cached, run_concurrently, create_small_dataframe
from wickline.sources.warehouse import Warehouse


class PublishedModels(NamedTuple):
    """Views over the raw tables and materialized marts, keyed by model name."""

    views: dict[str, DataFrame]
    marts: dict[str, DataFrame]

    def describe(self) -> DataFrame:
        """Return each model's materialization, row count, coin count and date range."""
        summaries = [
            _describe_model(name, materialization, model_df)
            for materialization, models in (("view", self.views), ("table", self.marts))
            for name, model_df in models.items()
        ]
        return reduce(DataFrame.unionByName, summaries)


def build(raw_tables: Mapping[str, DataFrame], warehouse: Warehouse) -> PublishedModels:
    """Publish the three views and fully refresh the three marts.

    Daily returns are computed once for all marts. Each mart is replaced atomically, so an
    interrupted build leaves it at either its old or its new version.
    """
    views = define_views(raw_tables)
    with cached(views["int_daily_returns"]) as returns_df:
        mart_definitions = define_marts(raw_tables, returns_df)
        tables = {
            name: with_column_comments(mart_df)
            for name, mart_df in mart_definitions.items()
        }
        tables["model_descriptions"] = create_small_dataframe(
            warehouse.spark,
            [
                {
                    "model": name,
                    "materialized": materialization,
                    "model_description": MODEL_COMMENTS[name],
                }
                for materialization, models in (
                    ("view", views),
                    ("table", mart_definitions),
                )
                for name in models
            ],
        )
        write_tasks = [
            partial(warehouse.table(name).replace, df) for name, df in tables.items()
        ]
        marts = dict(
            zip(mart_definitions, run_concurrently(warehouse.spark, *write_tasks))
        )
    for name, model_df in {**views, **marts}.items():
        model_df.createOrReplaceTempView(name)
    return PublishedModels(views, marts)


def publish(
    raw_tables: Mapping[str, DataFrame], warehouse: Warehouse
) -> PublishedModels:
    """Store external raw tables and build from those copies, so the views outlive the session."""
    write_tasks = [
        partial(warehouse.table(name).replace, raw_tables[name]) for name in RAW_TABLES
    ]
    return build(
        dict(zip(RAW_TABLES, run_concurrently(warehouse.spark, *write_tasks))),
        warehouse,
    )


def register_models(warehouse: Warehouse) -> None:
    """Register all published tables and views as temporary views for Spark SQL."""
    warehouse.register_views()
    raw_tables = {name: warehouse.table(name) for name in RAW_TABLES}
    if all(table.version for table in raw_tables.values()):
        for name, view_df in define_views(
            {name: table.read() for name, table in raw_tables.items()}
        ).items():
            with_column_comments(view_df).createOrReplaceTempView(name)


def _describe_model(name: str, materialization: str, model_df: DataFrame) -> DataFrame:
    if "first_date" not in model_df.columns:
        date_col = (
            F.col("date") if "date" in model_df.columns else F.lit(None).cast("date")
        )
        model_df = model_df.withColumns({"first_date": date_col, "last_date": date_col})
    return model_df.agg(
        F.lit(name).alias("model"),
        F.lit(materialization).alias("materialized"),
        F.count("*").alias("row_count"),
        F.count_distinct("coin_id").alias("coins"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )
