"""Combine per-part CRC-32 checksums so that no single task has to read the whole byte string.

A CRC is a polynomial remainder over GF(2). Appending n bytes multiplies it by x^(8n) and then adds
the CRC of those bytes. Bit 31 holds the constant term and bit 0 the coefficient of x^31.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    bit_xor,
    getbit,
    lit,
    sequence,
    shiftright,
    struct,
    when,
)

from barcast.functions.numeric import as_column

# The CRC-32 generator polynomial used by gzip and Spark's crc32, without its leading term.
CRC32_POLYNOMIAL = 0xEDB88320
BYTE_SHIFT_FACTOR = 1 << (31 - 8)


def combine_crc32(crc: Column | str, bytes_after: Column | str) -> Column:
    """Aggregate the CRC-32 of concatenated parts from each part's CRC and the number of bytes after it."""
    return bit_xor(_shift_crc(as_column(crc), as_column(bytes_after).cast("bigint")))


def _shift_crc(crc: Column, num_bytes: Column) -> Column:
    """Multiply ``crc`` by x^(8 * num_bytes) using exponentiation by squaring."""

    def make_state(value: Column, power: Column) -> Column:
        return struct(
            value.cast("bigint").alias("value"), power.cast("bigint").alias("power")
        )

    def step(acc: Column, bit: Column) -> Column:
        value, power = acc["value"], acc["power"]
        return make_state(
            when(getbit(num_bytes, bit) == 1, _gf2_multiply(value, power)).otherwise(
                value
            ),
            _gf2_multiply(power, power),
        )

    return aggregate(
        sequence(lit(0), lit(62)), make_state(crc, lit(BYTE_SHIFT_FACTOR)), step
    )["value"]


def _gf2_multiply(left: Column, right: Column) -> Column:
    """Multiply two GF(2) polynomials modulo the CRC-32 polynomial using Horner's rule."""

    def step(product: Column, bit: Column) -> Column:
        shifted = shiftright(product, 1).bitwiseXOR(
            product.bitwiseAND(1) * CRC32_POLYNOMIAL
        )
        return shifted.bitwiseXOR(getbit(left, bit) * right)

    return aggregate(sequence(lit(0), lit(31)), lit(0).cast("bigint"), step)
