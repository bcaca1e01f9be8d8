"""Format and parse a forecast's published price, return and confidence strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    array_repeat,
    call_function,
    concat,
    floor,
    get,
    lit,
    log2,
    lpad,
    ltrim,
    regexp_replace,
    substr,
    transform,
    translate,
    when,
)

from barcast.functions.numeric import as_column, is_finite

# Field names of a published record: price, return and confidence.
DISPLAY_FIELDS = ("pred", "expected_return", "confidence")
# The unit of a confidence score, Korean for "points".
POINTS_SUFFIX = "점"
# From this magnitude up, the formatted number needs more digits than a double's usual string form has.
LARGE_NUMBER_THRESHOLD = 1e12


def format_price(price: Column | str, is_korean: Column) -> Column:
    """Format won truncated with thousands separators ('71,234'), or dollars to the cent ('$1234.50')."""
    price = as_column(price)
    won = _format_number(price - price % 1, "#,##0")
    return when(is_korean, won).otherwise(
        concat(lit("$"), _format_number(price, "0.00"))
    )


def format_return(percent: Column | str) -> Column:
    return concat(_format_number(as_column(percent), "0.00"), lit("%"))


def format_confidence(score: Column | str) -> Column:
    return concat(_format_number(as_column(score), "0.0"), lit(POINTS_SUFFIX))


def parse_display_number(text: Column | str) -> Column:
    """Parse the number in a published string. Return null for non-numeric values such as '$nan'."""
    number = translate(text, f"$,%{POINTS_SUFFIX}", "")
    return when(number.rlike(r"\A-?[0-9]+(\.[0-9]+)?\z"), number.try_cast("double"))


def _format_number(value: Column, pattern: str) -> Column:
    """Format a number with half-even rounding of its exact binary value, so 2.675 gives '2.67'.

    Only the pattern form of ``format_number`` does this; ``format_string`` would give '2.68'.
    """
    formatted = call_function("format_number", value, lit(pattern))
    return when(
        is_finite(value) & (F.abs(value) >= LARGE_NUMBER_THRESHOLD),
        _format_large_number(value, pattern),
    ).otherwise(formatted)


def _format_large_number(value: Column, pattern: str) -> Column:
    """Format the integer and fractional parts of a large number separately to keep its exact digits.

    ``format_number`` alone would zero-pad the double's shortest decimal representation.
    """
    magnitude = F.abs(value)
    fraction = call_function("format_number", magnitude % 1, lit(pattern))
    rounded = (magnitude.cast("bigint") + fraction.startswith("1").cast("int")).cast(
        "string"
    )
    integer_part = when(magnitude < 2.0**62, rounded).otherwise(
        _exact_integer_digits(magnitude)
    )
    if "," in pattern:
        integer_part = regexp_replace(integer_part, r"\B(?=(\d{3})+$)", ",")
    return concat(
        when(value < 0, "-").otherwise(""), integer_part, substr(fraction, lit(2))
    )


def _exact_integer_digits(magnitude: Column) -> Column:
    """Return the exact decimal digits of a double of at least 2^62.

    The mantissa is doubled repeatedly as a big integer stored in 18-digit limbs.
    """
    exponent = (floor(log2(magnitude)) - 57).cast("int")
    base = 10**18
    mantissa = (magnitude / F.pow(lit(2.0), exponent)).cast("bigint")

    def double_limbs(limbs: Column, _: Column) -> Column:
        def carry(index: Column) -> Column:
            return (get(limbs, index + 1) >= base // 2).eqNullSafe(True).cast("int")

        return transform(limbs, lambda limb, index: limb * 2 % base + carry(index))

    initial_limbs = array_append(array_repeat(lit(0).cast("bigint"), 17), mantissa)
    limbs = aggregate(array_repeat(lit(0), exponent), initial_limbs, double_limbs)
    return ltrim(
        array_join(transform(limbs, lambda limb: lpad(limb, 18, "0")), ""), lit("0")
    )
