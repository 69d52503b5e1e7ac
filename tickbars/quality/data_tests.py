"""The eleven data quality tests for the staged ticks and the fact table."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbars.models.bars import daily_ohlc, aggregate_daily_bars
from tickbars.models.ticks import with_trade_date
from tickbars.operators.frames import unpivot_structs
from tickbars.quality.checks import (
    violates_rule,
    is_missing,
    is_out_of_range,
    find_null_values,
    is_duplicate_key,
    is_duplicate_in_group,
)
from tickbars.schemas import BAR_KEY, TICK_KEY

HIGH_AT_LEAST_LOW = "high_price >= low_price"


@dataclass(frozen=True)
class DataTest:
    """A named test on a model. Rows that match the `offends` predicate count as failures."""

    model: str
    name: str
    offends: Column

    @property
    def counter(self) -> str:
        """The name of this test's failure count column."""
        return f"failures_{self.model}_{self.name}"


@dataclass(frozen=True)
class DataTestResult:
    """The result of one test."""

    model: str
    test_name: str
    failures: int
    status: str


class DataTestsFailed(RuntimeError):
    """Raised after all tests have run if any failed. `verdicts` holds every result."""

    def __init__(self, results: Sequence[DataTestResult]):
        self.verdicts = list(results)
        failed = (
            f"{result.model}.{result.test_name} ({result.failures})"
            for result in results
            if result.failures
        )
        super().__init__(f"Data tests failed: {', '.join(failed)}")


def close_not_positive() -> Column:
    """Return a predicate that flags close prices that are not positive."""
    return is_out_of_range("close_price", lower=0, inclusive=False)


def staging_tests(by_day: bool = False) -> list[DataTest]:
    """Return the five staging tests. Set `by_day` for ticks already partitioned by day to avoid a shuffle."""
    is_duplicate = (
        is_duplicate_in_group(BAR_KEY, "tick_at")
        if by_day
        else is_duplicate_key(*TICK_KEY)
    )
    return [
        DataTest("staging", "symbol_not_null", is_missing("symbol")),
        DataTest("staging", "tick_at_not_null", is_missing("tick_at")),
        DataTest("staging", "close_not_null", is_missing("close_price")),
        DataTest("staging", "close_positive", close_not_positive()),
        DataTest("staging", "key_unique", is_duplicate),
    ]


def fact_tests() -> list[DataTest]:
    """Return the six tests for daily bars."""
    return [
        DataTest("fact", "symbol_not_null", is_missing("symbol")),
        DataTest("fact", "trade_date_not_null", is_missing("trade_date")),
        DataTest("fact", "close_not_null", is_missing("close_price")),
        DataTest("fact", "high_not_null", is_missing("high_price")),
        DataTest("fact", "high_at_least_low", violates_rule(HIGH_AT_LEAST_LOW)),
        DataTest("fact", "key_unique", is_duplicate_key(*BAR_KEY)),
    ]


def _with_failure_flags(df: DataFrame, tests: Sequence[DataTest]) -> DataFrame:
    return df.withColumns({test.counter: test.offends.cast("long") for test in tests})


def _failure_count_sql(test: DataTest) -> str:
    return f"coalesce(sum({test.counter}), 0) AS {test.counter}"


def _build_test_report(
    failure_counts: DataFrame, tests: Sequence[DataTest]
) -> DataFrame:
    result_structs = [
        F.expr(
            f"struct('{test.model}' AS model, '{test.name}' AS test_name, {test.counter} AS failures)"
        )
        for test in tests
    ]
    totals = failure_counts.selectExpr(*map(_failure_count_sql, tests))
    return unpivot_structs(totals, [], result_structs).selectExpr(
        "*", "if(failures = 0, 'pass', 'fail') AS status"
    )


def run_tests(df: DataFrame, tests: Sequence[DataTest]) -> DataFrame:
    """Return one row per test with its `failures` and `status`, computed in a single pass."""
    return _build_test_report(_with_failure_flags(df, tests), tests)


def audited_bars(ticks: DataFrame) -> DataFrame:
    """Build the daily model with per-bar failure counts for the staging tests.

    Testing the ticks in the same pass that builds the bars avoids a second scan of the raw table.
    """
    tests = staging_tests(by_day="trade_date" in ticks.columns)
    return daily_ohlc(
        _with_failure_flags(ticks, tests),
        *(F.expr(_failure_count_sql(test)) for test in tests),
    )


def get_audit_schema() -> str:
    """Return the DDL schema of the columns that `audited_bars` adds."""
    return ", ".join(f"{test.counter} bigint" for test in staging_tests())


def build_audit_report(bars: DataFrame) -> DataFrame:
    """Build the report for all eleven tests using only the output of `audited_bars`."""
    bar_tests = fact_tests()
    return _build_test_report(
        _with_failure_flags(bars, bar_tests), [*staging_tests(), *bar_tests]
    )


def collect_test_results(report: DataFrame) -> list[DataTestResult]:
    """Collect the results of a test report to the driver."""
    return [DataTestResult(*row) for row in report.collect()]


def run_all_tests(ticks: DataFrame, facts: DataFrame) -> list[DataTestResult]:
    """Run all eleven tests."""
    return collect_test_results(
        run_tests(ticks, staging_tests()).unionByName(run_tests(facts, fact_tests()))
    )


def require_pass(results: Sequence[DataTestResult]) -> None:
    """Raise `DataTestsFailed` unless every test passed."""
    if any(result.failures for result in results):
        raise DataTestsFailed(results)


def find_null_violations(ticks: DataFrame) -> DataFrame:
    """Return the ticks and bars that fail any of the seven not-null tests, one row per null value."""
    tick_nulls = find_null_values(with_trade_date(ticks), [*TICK_KEY, "close_price"])
    bar_nulls = find_null_values(
        aggregate_daily_bars(ticks), [*BAR_KEY, "close_price", "high_price"]
    )
    return tick_nulls.selectExpr(
        "'staging' AS model", "column_name", *BAR_KEY, "tick_at"
    ).unionByName(
        bar_nulls.selectExpr(
            "'fact' AS model", "column_name", *BAR_KEY, "timestamp(NULL) AS tick_at"
        )
    )
