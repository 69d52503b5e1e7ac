"""Exact price arithmetic.

Prices have nine decimal places. A double rounded to nine places maps to exactly one such decimal
and has the same sort order, so tick prices stay 8-byte doubles through sorts and shuffles. They
are cast to decimal only for exact arithmetic and in results.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickbars.schemas import PRICE_TYPE


def _round_to_nine_decimals_sql(column: str) -> str:
    # round() converts through a decimal string, so call it only for the few prices that need rounding.
    return f"if(rint({column} * 1e9) / 1e9 = {column}, {column}, round({column}, 9))"


def round_to_nine_decimals(column: str) -> Column:
    """Round a double to nine decimal places, half away from zero. NaN and infinity are unchanged."""
    return F.expr(_round_to_nine_decimals_sql(column))


def unusable_price_sql(column: str) -> str:
    """Return a SQL predicate for a double that is NaN, infinite or too large for `PRICE_TYPE`."""
    # Spark sorts NaN above every number, so one comparison catches it too.
    return f"abs({column}) >= 1e29"


def checked_price_sql(column: str) -> str:
    """Return the SQL expression for `checked_price`."""
    error_expr = f"raise_error(concat('{column} is not a usable price: ', {column}))"
    return f"if({unusable_price_sql(column)}, {error_expr}, {_round_to_nine_decimals_sql(column)})"


def checked_price(column: str) -> Column:
    """Round like `round_to_nine_decimals`, but fail the job if the value does not fit `PRICE_TYPE`."""
    return F.expr(checked_price_sql(column))


def as_decimal_sql(column: str) -> str:
    """Return the SQL expression for `as_decimal`."""
    # A direct cast converts through a decimal string. Below one million, a double holds the billionths exactly.
    from_billionths = (
        f"cast(bigint(rint({column} * 1e9)) * 0.000000001 AS {PRICE_TYPE})"
    )
    use_fast_path = f"typeof({column}) = 'double' AND abs({column}) < 1e6"
    return f"if({use_fast_path}, {from_billionths}, cast({column} AS {PRICE_TYPE}))"


def as_decimal(column: str) -> Column:
    """Cast a rounded price to the decimal type used in results and stored tables."""
    return F.expr(as_decimal_sql(column))


def whole_part(column: str) -> str:
    """Return SQL for a price rounded down to an integer.

    Spark reduces the scale whenever a result could exceed 38 digits of precision, which applies to any
    arithmetic on `PRICE_TYPE`. Exact calculations avoid this by splitting a price into two integers.
    """
    return f"floor(cast({column} AS {PRICE_TYPE}))"


def fraction_part(column: str) -> str:
    """Return SQL for a price minus its `whole_part`, in billionths."""
    return f"bigint(pmod(cast({column} AS {PRICE_TYPE}), 1) * 1000000000)"


def to_billionths_sql(column: str) -> str:
    """Return SQL for a price as an integer number of billionths."""
    return f"({whole_part(column)} * 1000000000 + {fraction_part(column)})"


def sign_of_parts_sql(whole: str, fraction: str) -> str:
    """Return SQL for the sign of `whole + fraction / 1e9`. Requires `abs(fraction / 1e9) < 1e9`."""
    return f"sign(bigint(least(greatest({whole}, -1000000000), 1000000000)) * 1000000000 + {fraction})"


def sign_of_sum_sql(*terms: tuple[int, str]) -> str:
    """Return SQL for the exact sign of a weighted sum of prices, given as (small integer factor, price) terms."""
    whole, fraction = (
        " + ".join(f"{factor} * {part_fn(price)}" for factor, price in terms)
        for part_fn in (whole_part, fraction_part)
    )
    return sign_of_parts_sql(whole, fraction)


def rounded_mean(whole_sum: str, fraction_sum: str, count: str) -> Column:
    """Compute the mean of `count` prices from the sums of their parts, rounded once, half away from zero."""
    remainder = f"bigint(pmod({whole_sum}, {count}))"
    quotient = f"cast(({whole_sum} - {remainder}) / {count} AS decimal(30,0))"
    rounding_offset = f"{count} - int({sign_of_parts_sql(whole_sum, fraction_sum)} < 0)"
    billionths = f"(2 * ({remainder} * 1000000000 + {fraction_sum}) + {rounding_offset}) div (2 * {count})"
    # Multiplying a 38-digit decimal by 1e-9 would lose scale, so append an exponent to the string instead.
    return F.expr(
        f"cast(string({quotient} * 1000000000 + {billionths}) || 'e-9' AS {PRICE_TYPE})"
    )


def growth_rate(new: str, old: str) -> Column:
    """Compute `new / old - 1` as a double. Divides whole billionths so that equal ratios give equal results."""
    return F.expr(f"(rint({new} * 1e9) - rint({old} * 1e9)) / rint({old} * 1e9)")


def _let_binding_sql(value: str, name: str, body: str) -> str:
    """Return SQL for `body` with `name` bound to `value`, so `value` appears and is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def rounded_return_sql(close: str, open_: str) -> str:
    """Return the SQL expression for `rounded_return`."""
    estimate = f"((double({close}) - double({open_})) / double({open_}) * 1e9)"
    # With an open of 10^20 or more, the fractional part of the close is far below the return's ninth decimal place.
    close_units, open_units = (
        f"if(abs({open_}) < 1e20, {to_billionths_sql(price)}, {whole_part(price)})"
        for price in (close, open_)
    )
    remainder = "(pair.change % pair.base)"
    scaled_remainder = f"({remainder} * 1000000000)"
    quotient = (
        f"try_cast(try_divide(pair.change - {remainder}, pair.base) AS decimal(29,0))"
    )
    billionths = f"{scaled_remainder} div pair.base + int({scaled_remainder} % pair.base * 2 >= pair.base)"
    digits = "concat(size.whole + size.ninths div 1000000000, '.', lpad(size.ninths % 1000000000, 9, '0'))"
    sign = f"if(({close} < {open_}) = ({open_} > 0), '-', '')"
    exact_return = _let_binding_sql(
        f"struct({quotient} AS whole, {billionths} AS ninths)",
        "size",
        f"try_cast({sign} || {digits} AS {PRICE_TYPE})",
    )
    return f"""
        CASE
            WHEN {open_} = 0 THEN NULL
            WHEN abs({estimate}) < 1e11 AND abs({estimate} - rint({estimate})) < 0.499d
                THEN cast(bigint(rint({estimate})) * 0.000000001 AS {PRICE_TYPE})
            ELSE {_let_binding_sql(f"struct(abs({close_units} - {open_units}) AS change, abs({open_units}) AS base)", "pair", exact_return)}
        END"""


def rounded_return(close: str, open_: str) -> Column:
    """Compute `(close - open) / open`, rounded once to nine decimal places, half away from zero.

    Returns null if the open is zero, either price is null, or the result overflows `PRICE_TYPE`. Uses doubles in nearly
    all cases, falling back to exact long division near a rounding tie or when the quotient is too large to be accurate.
    """
    return F.expr(rounded_return_sql(close, open_))
