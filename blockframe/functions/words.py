"""Column expressions that decode 32-byte ABI words held as hex strings.

Every function takes and returns pyspark ``Column`` objects built only from
built-in expressions, so decoding stays inside whole-stage codegen.  A *word*
here is 64 lower-case hex digits without the ``0x`` prefix.

Numbers wider than 64 bits are assembled from ``conv`` limbs in
``DECIMAL(38,0)``.  Conversions to ``DOUBLE`` are correctly rounded: values up
to 30 hex digits (120 bits) go through an exact decimal, larger ones keep their
top 30 digits plus a sticky bit for the rest and are then scaled by a power of
two, which is exact.
"""

from __future__ import annotations

import pyspark.sql.functions as F
from pyspark.sql import Column

WORD_DIGITS = 64
ZERO_WORD = "0" * WORD_DIGITS
ZERO_HASH = "0x" + ZERO_WORD
ZERO_ADDRESS = "0x" + "0" * 40

_TWO_64 = "18446744073709551616"
_HEX = "0123456789abcdef"
_HEX_COMPLEMENT = "fedcba9876543210"


def word(data: Column, index: int) -> Column:
    """Word ``index`` (from 0) of a hex data string that starts with ``0x``."""
    return F.substring(data, 3 + WORD_DIGITS * index, WORD_DIGITS)


def has_word(data: Column, index: int) -> Column:
    """True when the data holds a whole word at ``index``."""
    return F.length(data) >= 2 + WORD_DIGITS * (index + 1)


def topic_word(topic: Column) -> Column:
    """The 64 hex digits of a ``0x`` topic string."""
    return F.substring(topic, 3, WORD_DIGITS)


def is_word(h: Column) -> Column:
    """True for exactly 64 lower-case hex digits."""
    return h.rlike("^[0-9a-f]{64}$")


def _prefix_is(h: Column, digits: int, char: str) -> Column:
    return F.substring(h, 1, digits) == F.lit(char * digits)


def address(h: Column) -> Column:
    """Low 20 bytes of a word as a lower-case ``0x`` address."""
    return F.concat(F.lit("0x"), F.substring(h, 25, 40))


def address_ok(h: Column) -> Column:
    """An address word is valid only when its top 12 bytes are zero."""
    return is_word(h) & _prefix_is(h, 24, "0")


def uint_ok(h: Column, bits: int) -> Column:
    """True when the unsigned word is below ``2**bits``."""
    lead = (256 - bits) // 4
    ok = is_word(h)
    if lead:
        ok = ok & _prefix_is(h, lead, "0")
    return ok


def uint63_ok(h: Column) -> Column:
    """True when the unsigned word fits a signed 64-bit integer."""
    return is_word(h) & _prefix_is(h, 48, "0") & (F.substring(h, 49, 1) < F.lit("8"))


def int_ok(h: Column, bits: int) -> Column:
    """True when the two's-complement word lies in ``[-2**(bits-1), 2**(bits-1))``."""
    lead = (256 - bits) // 4
    sign_digit = F.substring(h, lead + 1, 1)
    positive = _prefix_is(h, lead, "0") & (sign_digit < F.lit("8"))
    negative = _prefix_is(h, lead, "f") & (sign_digit >= F.lit("8"))
    return is_word(h) & (positive | negative)


def is_negative(h: Column) -> Column:
    return F.substring(h, 1, 1) >= F.lit("8")


def uint_to_long(h: Column, bits: int) -> Column:
    """Unsigned word below ``2**bits`` (``bits <= 63``) as ``BIGINT``."""
    digits = bits // 4 + (1 if bits % 4 else 0)
    return F.conv(F.substring(h, WORD_DIGITS - digits + 1, digits), 16, 10).cast("bigint")


def int_to_int(h: Column) -> Column:
    """Two's-complement word known to fit 32 bits, as ``INT``."""
    return F.conv(F.substring(h, 49, 16), 16, -10).cast("bigint").cast("int")


def _dec30(p: Column) -> Column:
    """30 hex digits (zero-padded on the left) as an exact ``DECIMAL(38,0)``."""
    high = F.conv(F.substring(p, 1, 14), 16, 10).cast("decimal(38,0)")
    low = F.conv(F.substring(p, 15, 16), 16, 10).cast("decimal(38,0)")
    return (high * F.lit(_TWO_64).cast("decimal(38,0)") + low).cast("decimal(38,0)")


def hex_to_double(h: Column, plus_one: bool = False) -> Column:
    """Correctly rounded ``DOUBLE`` of an unsigned hex number (plus one if asked).

    ``plus_one`` serves negative two's-complement values, whose magnitude is
    the complement plus one.
    """
    s = F.regexp_replace(h, "^0+", "")
    n = F.length(s)
    small = _dec30(F.lpad(s, 30, "0"))
    if plus_one:
        small = small + F.lit(1).cast("decimal(38,0)")
    small_value = small.cast("double")

    top = _dec30(F.substring(s, 1, 30))
    rest = F.substring(s, 31, WORD_DIGITS)
    scale = F.pow(F.lit(2.0), (n - 30) * 4)
    one = F.lit(1).cast("decimal(38,0)")
    even = (top % F.lit(2)) == F.lit(0)
    if plus_one:
        carries = rest.rlike("^f*$")
        big_top = F.when(carries, top + one).when(even, top + one).otherwise(top)
    else:
        sticky = rest.rlike("[1-9a-f]")
        big_top = F.when(sticky & even, top + one).otherwise(top)
    big_value = big_top.cast("decimal(38,0)").cast("double") * scale
    return F.when(n <= 30, small_value).otherwise(big_value)


def complement(h: Column) -> Column:
    """Bitwise complement of a hex string."""
    return F.translate(h, _HEX, _HEX_COMPLEMENT)


def uint_to_double(h: Column) -> Column:
    """Unsigned word as a correctly rounded ``DOUBLE``."""
    return hex_to_double(h)


def int_to_double(h: Column) -> Column:
    """Two's-complement word as a correctly rounded ``DOUBLE`` (never ``-0.0``)."""
    magnitude = hex_to_double(complement(h), plus_one=True)
    return F.when(is_negative(h), F.lit(0.0) - magnitude).otherwise(hex_to_double(h))


def negate(x: Column) -> Column:
    """``0 - x``, which turns ``0.0`` into ``0.0`` rather than ``-0.0``."""
    return F.lit(0.0) - x


def x96_to_double(h: Column) -> Column:
    """Q64.96 fixed point: the unsigned word times ``2**-96`` (exact scaling)."""
    return hex_to_double(h) * F.lit(2.0 ** -96)


def fixed18(x: Column) -> Column:
    """A 1e18 fixed-point value as a plain ``DOUBLE``."""
    return x * F.lit(1e-18)
