"""Parse and validate landed lines against the raw table's fixed schema."""

from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbars.functions import json_values
from tickbars.functions.text import has_text
from tickbars.functions.times import timestamp_from_date
from tickbars.operators.frames import evaluate_once
from tickbars.operators.series import register_pickle_by_value
from tickbars.schemas import RAW_COLUMNS, RAW_PRICE_COLUMNS, TICK_FIELDS
from tickbars.sources.envelopes import summarize_record
from tickbars.sources.landing import source_file

register_pickle_by_value(__name__)

# The job for a run date is scheduled for 06:00 UTC on the next day.
SCHEDULED_DELAY = timedelta(hours=30)

# A simple line contains only tick fields, with values that Spark's JSON reader always parses correctly.
_SIMPLE_STRING = r'"[^"\\\x00-\x1f]*+"'
_SIMPLE_INTEGER = r"-?(?:0|[1-9]\d{0,17})"
_SIMPLE_VALUES = {
    "symbol": _SIMPLE_STRING,
    "timestamp": f"{_SIMPLE_STRING}|{_SIMPLE_INTEGER}",
    "|".join(RAW_PRICE_COLUMNS): rf"{_SIMPLE_INTEGER}(?:\.\d{{1,20}})?",
    "volume": _SIMPLE_INTEGER,
}
_SIMPLE_FIELD = "|".join(
    f'"(?:{keys})": ?(?:{pattern}|null)' for keys, pattern in _SIMPLE_VALUES.items()
)
_SIMPLE_LINE = rf"\A\{{(?:{_SIMPLE_FIELD})(?:, ?(?:{_SIMPLE_FIELD})){{0,6}}\}}\z"
_SIMPLE_LINE_SCHEMA = "symbol string, timestamp string, open double, high double, low double, close double, volume bigint"


def scheduled_load_time(delay: timedelta = SCHEDULED_DELAY) -> Column:
    """Derive the load time from the run date, so a late load never supersedes a newer revision."""
    return timestamp_from_date("dt", delay)


def _with_strict_parse(lines: DataFrame, json_expr: str) -> DataFrame:
    """Parse `json_expr` and add its `fields` map, its first `unknown` key and a `strict` struct of tick fields."""
    known_keys_sql = ", ".join(f"'{name}'" for name in RAW_COLUMNS)
    strict_tick = F.struct(
        json_values.as_string("symbol_value").alias("symbol"),
        F.col("fields").getItem("timestamp").alias("timestamp"),
        *(
            json_values.parse_number(f"fields['{name}']").alias(name)
            for name in RAW_PRICE_COLUMNS
        ),
        json_values.parse_integer("fields['volume']").alias("volume"),
    )
    specs = {
        "fields": ("", "map<string, string>"),
        "symbol_value": (json_values.json_key_path("symbol"), "variant"),
    }
    return json_values.with_json_values(lines, json_expr, **specs).withColumns(
        {
            "strict": F.when(F.col("fields").isNotNull(), strict_tick),
            "unknown": F.expr(
                f"array_min(array_except(map_keys(fields), array({known_keys_sql})))"
            ),
        }
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add typed tick fields and a validation result to each non-blank line.

    `reason` is null for a valid line, otherwise 'not_object', 'unknown_field' or 'bad_value', and
    `field` is the first offending key. Missing values, nulls and quoted numbers are valid.
    Nearly all lines are simple and take a fast path through Spark's JSON reader instead of the strict parser.
    """
    flagged = lines.where(has_text("line")).withColumn(
        "is_plain", F.col("line").rlike(_SIMPLE_LINE)
    )
    simple_tick = F.from_json(F.expr("if(is_plain, line, NULL)"), _SIMPLE_LINE_SCHEMA)
    typed_columns = {name: F.col(f"tick.{name}") for name in TICK_FIELDS} | {
        "timestamp": json_values.as_time("tick.timestamp")
    }
    raw_exprs = {name: f"fields['{name}']" for name in TICK_FIELDS} | {
        "timestamp": "tick.timestamp"
    }
    bad_value_cases = " ".join(
        f"WHEN {name} IS NULL AND {raw_exprs[name]} IS NOT NULL THEN '{name}'"
        for name in sorted(raw_exprs)
    )
    reason_sql = """
        CASE
            WHEN tick IS NULL THEN 'not_object'
            WHEN unknown IS NOT NULL THEN 'unknown_field'
            WHEN misfit IS NOT NULL THEN 'bad_value'
        END"""
    return (
        _with_strict_parse(flagged, "if(is_plain, NULL, line)")
        .withColumn("plain", evaluate_once(simple_tick))
        .withColumn("tick", F.coalesce("plain", "strict"))
        .withColumns(typed_columns)
        .withColumn("misfit", F.expr(f"CASE {bad_value_cases} END"))
        .selectExpr(
            *lines.columns,
            *TICK_FIELDS,
            f"{reason_sql} AS reason",
            "coalesce(unknown, misfit) AS field",
        )
    )


def with_lineage(parsed: DataFrame, loaded_at: Column) -> DataFrame:
    """Add lineage columns with each row's load time and source file."""
    return parsed.withColumns(
        {"_ingested_at": loaded_at, "_source_file": source_file()}
    )


def _summarize_records(lines: pa.Array) -> pa.Array:
    summaries = [
        summarize_record(line, "symbol") for line in lines.drop_null().to_pylist()
    ]
    indices = pa.array(
        np.cumsum(lines.is_valid()) - 1, mask=np.asarray(lines.is_null())
    )
    return pa.array(
        summaries, pa.struct({"members": pa.int32(), "symbol": pa.string()})
    ).take(indices)


def describe_records(lines: DataFrame) -> DataFrame:
    """Return each landed `record` with its `symbol` and field count.

    The rare objects that exceed Spark's parser limits on nesting depth, key length or number length fall back
    to the scanner.
    """
    unparsed = F.expr(
        "if(parsed IS NULL AND startswith(line, '{'), binary(line), NULL)"
    )
    return (
        lines.withColumn("parsed", evaluate_once(F.try_parse_json("line")))
        .select(
            "dt",
            "line",
            F.try_variant_get("parsed", "$.symbol", "variant").alias("symbol"),
            unparsed.alias("odd"),
        )
        .withColumn(
            "odd", F.arrow_udf(_summarize_records, "members int, symbol string")("odd")
        )
        .select(
            "dt",
            F.coalesce(
                json_values.as_string("symbol"),
                json_values.decode_json_string("odd.symbol"),
            ).alias("symbol"),
            F.coalesce("odd.members", F.array_size(F.json_object_keys("line"))).alias(
                "field_count"
            ),
            F.col("line").alias("record"),
        )
    )
