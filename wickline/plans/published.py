"""Reports on the published models, queried by table name from a separate Spark session."""

from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from wickline.models.descriptions import MODEL_COMMENTS
from wickline.plans.build import register_models
from wickline.quality.checks import DECLARED_CHECKS, NOT_NULL, UNIQUE
from wickline.sources.warehouse import Warehouse


def create_reader_session(spark: SparkSession, target: str) -> SparkSession:
    """Create a session with the caller's config and only the target's models registered."""
    session = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if session.conf.isModifiable(name):
            session.conf.set(name, value)
    register_models(Warehouse(session, target))
    return session


def trace_coins(session: SparkSession) -> DataFrame:
    """Return per-model row counts and the latest key metrics for each coin ID, including null."""
    metrics = {
        "mart_coin_summary": {
            name: F.max(name) for name in ("name", "symbol", "period_total_return_pct")
        },
        "mart_daily_returns": {
            "cumulative_return_pct": F.max_by("cumulative_return_pct", "date")
        },
        "mart_price_volatility": {
            "rolling_30d_volatility": F.max_by("rolling_30d_volatility", "date")
        },
    }
    per_model = [
        session.table(model)
        .groupBy("coin_id")
        .agg(
            F.count("*").alias(model),
            *(metric.alias(name) for name, metric in metrics.get(model, {}).items()),
        )
        for model in MODEL_COMMENTS
    ]
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), per_model
    )
    return combined.groupBy("coin_id").agg(
        *(
            F.coalesce(F.max(model), F.lit(0)).alias(f"{model}_rows")
            for model in MODEL_COMMENTS
        ),
        *(
            F.max(name).alias(name)
            for model_metrics in metrics.values()
            for name in model_metrics
        ),
    )


def column_catalog(session: SparkSession) -> DataFrame:
    """Return the data type, description, declared checks and null count of each model column."""
    models = session.table("model_descriptions").collect()
    return reduce(
        DataFrame.unionByName,
        (_profile_columns(session.table(row.model), row) for row in models),
    )


def _profile_columns(df: DataFrame, model: Row) -> DataFrame:
    declared = {check[1:] for check in DECLARED_CHECKS}
    profiles = [
        F.struct(
            F.lit(model.model).alias("model"),
            F.lit(model.materialized).alias("materialized"),
            F.lit(field.name).alias("column_name"),
            F.lit(position).cast("long").alias("position"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.lit((model.model, field.name, NOT_NULL) in declared).alias(
                "tested_not_null"
            ),
            F.lit((model.model, field.name, UNIQUE) in declared).alias("tested_unique"),
            F.col("row_count"),
            (F.col("row_count") - F.col(field.name)).alias("null_count"),
            F.lit(model.model_description).alias("model_description"),
            F.lit(field.metadata.get("comment"))
            .cast("string")
            .alias("column_description"),
        )
        for position, field in enumerate(df.schema, start=1)
    ]
    non_null_counts = (F.count(name).alias(name) for name in df.columns)
    return df.agg(F.count("*").alias("row_count"), *non_null_counts).select(
        F.inline(F.array(*profiles))
    )
