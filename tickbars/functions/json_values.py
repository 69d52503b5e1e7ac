"""Strict parsing of JSON text and its values.

Spark's JSON reader is too lenient for loading in some cases (unknown fields, trailing text) and too
strict in others (quoted numbers, epoch timestamps). Text is therefore parsed to a variant, and each
value is converted by the functions in this module, which return null for invalid values.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbars.operators.frames import evaluate_once
from tickbars.session import configure

_NUMBER_PATTERN = r"r'\A[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\z'"
# Casting to decimal evaluates every digit and the power of ten, so limit both the length and the exponent.
_BOUNDED_NUMBER_PATTERN = (
    r"r'\A(?!.{9999})[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?0*+\d{0,4}(?<=\d))?\z'"
)
_MINUTE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d"
_SECONDS_PATTERN = r":\d\d(?:\.\d+)?"
_ZONE_PATTERN = r"Z|[+-]\d\d(?::?\d\d)?"
_FULL_DATE_TIME_PATTERN = (
    rf"r'\A{_MINUTE_PATTERN}{_SECONDS_PATTERN}(?:{_ZONE_PATTERN})\z'"
)
_DATE_TIME_PATTERN = (
    rf"r'\A({_MINUTE_PATTERN})({_SECONDS_PATTERN})?({_ZONE_PATTERN})?\z'"
)

# Inclusive bounds of the years 1 to 9999, in epoch seconds.
_EPOCH_RANGE = (-62_135_596_800, 253_402_300_799)


def json_key_path(key: str) -> str:
    """Return the JSON path segment for an object key."""
    return f'["{key}"]'


def with_json_values(
    rows: DataFrame, text: str, **field_specs: tuple[str, str]
) -> DataFrame:
    """Extract one column per keyword argument, given as (path from the root of `text`, data type).

    A column is null if its value is missing or cannot be cast. All columns are null unless `text`
    is exactly one JSON value.
    """
    configure(rows.sparkSession)
    # The parser stops after the first value. To detect trailing text, wrap the input in an array
    # with its own hash as a sentinel, and check that the parser reached it.
    wrapped = F.expr(f"try_parse_json(concat('[', {text}, ',', xxhash64({text}), ']'))")
    is_fully_parsed = F.expr(
        f"try_variant_get(_sealed, '$[1]', 'bigint') = xxhash64({text})"
    )
    columns = {
        name: F.try_variant_get("_sealed", f"$[0]{path}", data_type)
        for name, (path, data_type) in field_specs.items()
    }
    return (
        rows.withColumn("_sealed", evaluate_once(wrapped))
        .withColumn("_sealed", F.when(is_fully_parsed, F.col("_sealed")))
        .withColumns(columns)
        .drop("_sealed")
    )


def json_type(variant: str) -> Column:
    """Return the JSON type of a variant: string, number, boolean, null, array or object."""
    # Call schema_of_variant only on scalars, because it would traverse an entire nested value.
    return F.expr(f"""
        CASE left(to_json({variant}), 1)
            WHEN '{{' THEN 'object' WHEN '[' THEN 'array' WHEN 'n' THEN 'null'
            WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean'
            WHEN '"' THEN if(schema_of_variant({variant}) = 'STRING', 'string', 'number')
            ELSE 'number'
        END""")


def as_string(variant: str) -> Column:
    """Return the value if it is a JSON string, otherwise null. Other types are not coerced."""
    return F.expr(
        f"if(schema_of_variant({variant}) = 'STRING', string({variant}), NULL)"
    )


def decode_json_string(scalar: str) -> Column:
    """Decode a JSON string literal. Return null for any other scalar."""
    return F.expr(rf"""
        CASE
            WHEN NOT startswith({scalar}, '"') THEN NULL
            WHEN contains({scalar}, '\\') THEN string(try_parse_json({scalar}))
            ELSE substr({scalar}, 2, length({scalar}) - 2)
        END""")


def unquote_json_scalar(scalar: str) -> Column:
    """Decode a JSON string literal, leaving the text of any other scalar unchanged."""
    return F.coalesce(decode_json_string(scalar), F.expr(scalar))


def parse_number(text: str) -> Column:
    """Parse text as a finite double."""
    number = f"try_cast({text} AS double)"
    return F.expr(
        f"if({text} RLIKE {_NUMBER_PATTERN} AND abs({number}) < double('inf'), {number}, NULL)"
    )


def parse_integer(text: str) -> Column:
    """Parse text as a 64-bit integer. Accepts 1e3 and 100.0, but not 1.5."""
    decimal_value = f"try_cast({text} AS decimal(38,19))"
    return F.expr(f"""
        CASE
            WHEN {text} RLIKE r'\\A-?\\d+\\z' THEN try_cast({text} AS bigint)
            WHEN {text} RLIKE {_BOUNDED_NUMBER_PATTERN} AND {decimal_value} = floor({decimal_value}) THEN try_cast({decimal_value} AS bigint)
        END""")


def as_epoch_time(text: str, units_per_second: int = 1) -> Column:
    """Parse text as an epoch timestamp with the given resolution."""
    epoch_value = f"try_cast({text} AS decimal(24,6))"
    min_value, max_value = (seconds * units_per_second for seconds in _EPOCH_RANGE)
    timestamp = (
        f"timestamp_micros(bigint({epoch_value} * {1_000_000 // units_per_second}))"
    )
    return F.expr(
        f"if({text} RLIKE {_BOUNDED_NUMBER_PATTERN} AND {epoch_value} BETWEEN {min_value} AND {max_value}, {timestamp}, NULL)"
    )


def parse_timestamp(text: str) -> Column:
    """Parse text as an ISO 8601 timestamp, assuming UTC if it has no offset."""
    minute, seconds, zone = (
        f"regexp_extract({text}, {_DATE_TIME_PATTERN}, {group})" for group in (1, 2, 3)
    )
    normalized = f"concat({minute}, if({seconds} = '', ':00', {seconds}), if({zone} = '', 'Z', {zone}))"
    return F.expr(f"""
        CASE
            WHEN {text} RLIKE {_FULL_DATE_TIME_PATTERN} THEN try_cast({text} AS timestamp)
            WHEN {text} RLIKE {_DATE_TIME_PATTERN} THEN try_cast({normalized} AS timestamp)
        END""")


def as_time(text: str, units_per_second: int = 1) -> Column:
    """Parse text as an ISO 8601 timestamp, falling back to epoch time."""
    return F.coalesce(parse_timestamp(text), as_epoch_time(text, units_per_second))
