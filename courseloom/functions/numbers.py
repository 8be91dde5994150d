"""Parse numbers from user-entered strings.

A valid number consists of digits with an optional sign, decimal point and exponent, ignoring
surrounding spaces. Spark's casts accept some invalid input (``NaN``, ``5d``, tabs) and reject some
valid input (``7.5`` as an integer), so the format is validated before casting. Invalid and
out-of-range values parse to null.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    format_number,
    format_string,
    greatest,
    least,
    length,
    lit,
    raise_error,
    regexp_extract,
    regexp_replace,
    replace,
    rpad,
    transform,
    try_divide,
    when,
)

# Capture groups: sign, integer digits, fractional digits, exponent.
_NUMBER = r"\A *([+-]?)(?=\.?[0-9])([0-9]*+)\.?([0-9]*+)(?:[eE]([+-]?[0-9]+))? *\z"
_EXPONENT_GROUP = 4

# Fast path: these formats cover nearly all input, and Spark can cast them directly.
_PLAIN_INTEGER = r"\A[0-9]+\z"
_PLAIN_DECIMAL = r"\A[0-9]{1,9}(?:\.[0-9]{1,9})?\z"

# A nonzero digit followed by more zeros than this overflows a 64-bit integer.
_MAX_ZEROS = 20


def is_digits(text: Column) -> Column:
    """Check whether the text consists of one or more Unicode decimal digits."""
    return text.rlike(r"\A\p{Nd}+\z")


def _normalize_for_cast(
    text: Column, plain_pattern: str, normalize: Callable[[Column], Column]
) -> Column:
    """Return the text unchanged if it matches ``plain_pattern``, otherwise apply ``normalize``.

    Wrapping the slow path in a lambda excludes it from code generation. If it were inlined,
    parsing just a few numbers would make a stage's main method too large for the JVM to compile.
    """
    normalized = transform(array(text), normalize)[0]
    return when(text.rlike(plain_pattern), text).when(text.isNotNull(), normalized)


def _extract_integer_part(text: Column) -> Column:
    """Return the sign and digits before the decimal point, after applying the exponent.

    The decimal point is shifted with string operations, because casting to double or decimal would
    round long ids and fractions such as ``0.99999999999999999999``.
    """
    signed_digits = regexp_replace(text, _NUMBER, "$1$2$3")
    point_position = length(regexp_replace(text, _NUMBER, "$1$2"))
    exponent = coalesce(
        regexp_extract(text, _NUMBER, _EXPONENT_GROUP).try_cast("double"), lit(0)
    )
    width = greatest(
        least(point_position + exponent, length(text) + _MAX_ZEROS), lit(0)
    )
    integer_part = regexp_replace(
        rpad(signed_digits, width.cast("int"), "0"), r"\A[+-]?\z", "0"
    )
    return when(text.rlike(_NUMBER), integer_part)


def read_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse the text as an integer, truncating toward zero."""
    return _normalize_for_cast(text, _PLAIN_INTEGER, _extract_integer_part).try_cast(
        data_type
    )


def read_double(text: Column) -> Column:
    """Parse the text as a double, with no additional rounding."""
    return when(text.rlike(_NUMBER), text).try_cast("double")


def parse_decimal(text: Column, precision: int, scale: int) -> Column:
    """Parse the text as a decimal, rounding half away from zero."""
    min_magnitude = 10.0 ** -(scale + 1)
    max_magnitude = 10.0 ** (precision - scale)

    # Check the range as a double: a decimal cast would expand an extreme exponent into all its digits.
    def handle_out_of_range(value: Column) -> Column:
        magnitude = F.abs(read_double(value))
        return when(magnitude < min_magnitude, "0").when(
            magnitude <= max_magnitude, value
        )

    return _normalize_for_cast(text, _PLAIN_DECIMAL, handle_out_of_range).try_cast(
        f"decimal({precision},{scale})"
    )


def require_parsed(number: Column, text: Column) -> Column:
    """Return the parsed number, or fail the job with the offending text if it is null."""
    return coalesce(
        number, raise_error(format_string("Not a readable number: %s", text))
    )


def percent_change(baseline: Column, value: Column) -> Column:
    """Return the percent change from ``baseline`` to ``value``, or null if ``baseline`` is 0."""
    return try_divide(value - baseline, baseline) * 100


def format_fixed(number: Column, decimals: int) -> Column:
    """Format a double with a fixed number of decimal places.

    This rounds the exact binary value, as C and Python do. ``format_string`` rounds the shortest
    decimal representation instead, which can differ in the last digit.
    """
    return replace(format_number(number, decimals), lit(","))
