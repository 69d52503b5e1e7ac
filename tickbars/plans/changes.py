"""Validate a model change before merging: build it in isolation, test it, and diff the fact table against production."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.models.bars import daily_ohlc
from tickbars.models.daily_prices import with_average_close
from tickbars.models.ticks import staged_ticks
from tickbars.operators.frames import union_all
from tickbars.plans.recovery import has_withdrawn_rows
from tickbars.plans.warehouse import Warehouse
from tickbars.quality import data_tests
from tickbars.quality.data_tests import DataTestResult
from tickbars.schemas import BAR_KEY
from tickbars.storage.scratch import materialize
from tickbars.storage.table import Transform


@dataclass(frozen=True)
class Models:
    """The three models, each a transform of its upstream layer. Each defaults to the production model."""

    staging: Transform = staged_ticks
    daily: Transform = daily_ohlc
    fact: Transform = with_average_close


def sql_model(query: str) -> Transform:
    """Create a model from a SQL query. `{source}` refers to the upstream layer, and literal braces must be doubled."""
    return lambda source_df: source_df.sparkSession.sql(query, source=source_df)


@dataclass(frozen=True)
class ModelBuild:
    """A materialized fact table and the results of the eleven data tests on it and its source ticks."""

    facts: DataFrame
    verdicts: list[DataTestResult]

    @property
    def failures(self) -> int:
        """The total failure count across all data tests."""
        return sum(result.failures for result in self.verdicts)


@dataclass(frozen=True)
class ModelChangeReport:
    """The production and candidate builds of the same raw rows."""

    production: ModelBuild
    candidate: ModelBuild

    def differences(self) -> DataFrame:
        """Diff the production and candidate fact tables using `compare_facts`."""
        return compare_facts(self.production.facts, self.candidate.facts)

    def require_pass(self) -> None:
        """Raise `DataTestsFailed` if any test fails on the candidate, even if it also fails in production."""
        data_tests.require_pass(self.candidate.verdicts)


def evaluate_model_change(warehouse: Warehouse, models: Models) -> ModelChangeReport:
    """Fully build `models` in scratch storage and test both candidate and production, without modifying the warehouse.

    If loads were added or withdrawn since the published table was built, the production models are also rebuilt in
    scratch storage, so that differences in the input are not attributed to the model change.
    """
    raw_parts = warehouse.raw.version().parts
    published_version = warehouse.daily_prices.version()
    raw_df = warehouse.raw.read(raw_parts)
    if warehouse.raw.parts_beyond(
        published_version.notes.get("raw_folders", ())
    ) or has_withdrawn_rows(warehouse, published_version):
        production = build_in_scratch(raw_df, Models())
    else:
        facts_df = warehouse.daily_prices.read(published_version.parts)
        production = ModelBuild(
            facts_df, data_tests.run_all_tests(staged_ticks(raw_df), facts_df)
        )
    return ModelChangeReport(production, build_in_scratch(raw_df, models))


def build_in_scratch(raw_df: DataFrame, models: Models) -> ModelBuild:
    """Materialize the fact table produced by `models` in scratch storage and run all data tests."""
    ticks_df = models.staging(raw_df)
    if models != Models(models.staging):
        facts_df = materialize(models.fact(models.daily(ticks_df)))
        return ModelBuild(facts_df, data_tests.run_all_tests(ticks_df, facts_df))
    # The production bar aggregation can also count tick-level test failures, avoiding a second scan of raw.
    audited_df = materialize(
        with_average_close(data_tests.audited_bars(ticks_df.drop("trade_date")))
    )
    counter_columns = (test.counter for test in data_tests.staging_tests())
    return ModelBuild(
        audited_df.drop(*counter_columns),
        data_tests.collect_test_results(data_tests.build_audit_report(audited_df)),
    )


def compare_facts(production_df: DataFrame, candidate_df: DataFrame) -> DataFrame:
    """Return one row per symbol and trade date in either table, with its `change_kind` and both close prices.

    `change_kind` is 'added', 'removed', 'changed' or 'unchanged'. For changed rows, `changed_columns` lists the
    differing columns in schema order. Comparisons are null-safe, including on keys, and a column missing from one
    table is treated as null. For duplicate keys, which the data tests report, the row that sorts highest is compared.
    """
    combined_df = union_all(
        [
            production_df.withColumn("is_new", F.lit(False)),
            candidate_df.withColumn("is_new", F.lit(True)),
        ]
    )
    compare_columns = [
        name for name in combined_df.columns if name not in (*BAR_KEY, "is_new")
    ]
    values = F.struct(*compare_columns)
    old = F.col("old")
    new = F.col("new")
    paired_df = combined_df.groupBy(*BAR_KEY).agg(
        F.max(F.when(~F.col("is_new"), values)).alias("old"),
        F.max(F.when(F.col("is_new"), values)).alias("new"),
    )
    changed_columns = F.concat_ws(
        ",",
        *(F.when(~old[name].eqNullSafe(new[name]), name) for name in compare_columns),
    )
    change_kind = (
        F.when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(changed_columns != "", "changed")
    )
    return paired_df.select(
        *BAR_KEY,
        change_kind.otherwise("unchanged").alias("change_kind"),
        F.when(change_kind == "changed", changed_columns).alias("changed_columns"),
        old["close_price"].alias("production_close"),
        new["close_price"].alias("candidate_close"),
    )
