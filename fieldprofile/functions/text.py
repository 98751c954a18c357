"""The text form of a cell and the expressions derived from it.

Every metric of a profile reads a cell through its text form, so this module is the one place
that decides how each Spark type prints. All expressions are built-in Spark functions, so they
stay inside whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A plain decimal number: optional sign, digits, optional dot and digits. \A and \z anchor the
# whole text (Java's $ would also accept a trailing newline).
NUMERIC_REGEX = r"\A[-+]?[0-9]+(\.[0-9]+)?\z"

# The only pattern that marks a column as holding whole-second date-times.
TIMESTAMP_PATTERN = "9999-99-99 99:99:99"

# Character classes of the pattern mask: ASCII digits become 9, upper-case letters A,
# lower-case letters a. Everything else is kept.
MASK_FROM = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
MASK_TO = "9" * 10 + "A" * 26 + "a" * 26
# The case-blind mask used by collated profiles: every ASCII letter becomes a.
MASK_TO_FOLDED = "9" * 10 + "a" * 52

TRUNCATION_MARK = "..."

def qcol(name: str) -> Column:
    """Refer to a column by its exact name, whatever characters it holds."""
    return F.col("`" + name.replace("`", "``") + "`")


def plain_float_text(c: Column) -> Column:
    """Shortest round-trip digits of a float or double, written without an exponent.

    Whole values keep '.0' (12.0, 10000000.0), 1e-05 prints as 0.00001, negative zero as 0.0,
    NaN as NaN and infinities as Infinity / -Infinity. Java prints exponent form exactly below
    1e-3 and from 1e7 on, so the common path is a single cast; the rare exponent path is kept
    small so the generated code of a wide table stays compact.
    """
    s = c.cast("string")
    # 1.2340E-5 -> digits "1234", exponent -5, sign from the number.
    digits = F.regexp_replace(s, r"^-?([0-9])\.([0-9]*?)0*E.*$", "$1$2")
    exp = F.substring_index(s, "E", -1).try_cast("int")
    sign = F.when(c < 0, F.lit("-")).otherwise(F.lit(""))
    large = F.concat(
        sign,
        F.rpad(digits, exp + 1, "0"),
        F.lit("."),
        F.coalesce(F.nullif(F.substring(digits, exp + 2, 400), F.lit("")), F.lit("0")),
    )
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    plain_range = (F.abs(c) >= 1e-3) & (F.abs(c) < 1e7)
    return (
        F.when(plain_range, s)
        .when(c.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(c), F.lit("NaN"))
        .when(c == 0, F.lit("0.0"))
        .when(F.abs(c) == float("inf"), s)
        .when(exp >= 0, large)
        .otherwise(small)
    )


def text_form(c: Column, data_type: T.DataType) -> Column:
    """The text every metric sees for a cell of the given Spark type; NULL stays NULL.

    Strings are unchanged (compared binary, whatever their declared collation); integers and
    decimals print plain digits, decimals keeping their scale; floats and doubles as in
    plain_float_text; booleans as 1 / 0; dates as YYYY-MM-DD; timestamps as
    YYYY-MM-DD HH:MM:SS plus the fraction without trailing zeros; binary as hex; arrays, maps,
    structs and variants as JSON.
    """
    if isinstance(data_type, T.StringType):
        if getattr(data_type, "collation", "UTF8_BINARY") != "UTF8_BINARY":
            return F.collate(c, "UTF8_BINARY")
        return c
    if isinstance(data_type, T.BooleanType):
        return F.when(c, F.lit("1")).when(~c, F.lit("0"))
    if isinstance(data_type, (T.FloatType, T.DoubleType)):
        return plain_float_text(c)
    if isinstance(data_type, T.BinaryType):
        return F.hex(c)
    if isinstance(data_type, (T.ArrayType, T.MapType, T.StructType)):
        return F.to_json(c)
    if type(data_type).__name__ == "VariantType":
        return F.to_json(c)
    return c.cast("string")


def is_long(v: Column, max_char_length: int) -> Column:
    """True when the value is over the limit in bytes and so gets the truncation mark."""
    return F.octet_length(v) > max_char_length


def truncate_text(v: Column, max_char_length: int) -> Column:
    """First max_char_length characters, plus '...' when the value is over that many bytes.

    Characters are Unicode code points and the mark depends on the byte length, so sixty
    'é' (120 bytes) keep all their characters and still get the mark.
    """
    return F.concat(
        F.substring(v, 1, max_char_length),
        F.when(is_long(v, max_char_length), F.lit(TRUNCATION_MARK)).otherwise(F.lit("")),
    )


def mask_pattern(v: Column, fold_case: bool = False) -> Column:
    """Character pattern of a text: ASCII digits to 9, letters to A / a (all to a if folded)."""
    return F.translate(v, MASK_FROM, MASK_TO_FOLDED if fold_case else MASK_TO)


def truncated_pattern(v: Column, max_char_length: int, fold_case: bool = False) -> Column:
    """Pattern of the first max_char_length characters, marked by the original byte length."""
    return F.concat(
        mask_pattern(F.substring(v, 1, max_char_length), fold_case),
        F.when(is_long(v, max_char_length), F.lit(TRUNCATION_MARK)).otherwise(F.lit("")),
    )


def ratio_half_up(numerator: Column, denominator: Column, precision: int) -> Column:
    """numerator / denominator of two integers, rounded half up to `precision` decimals.

    The division runs on decimal(38, 18), so the rounding sees the exact quotient's leading
    digits rather than a binary double; NULL when the denominator is 0 or NULL.
    """
    quotient = F.try_divide(
        numerator.cast("decimal(20,0)"), denominator.cast("decimal(20,0)")
    )
    return F.round(quotient, precision).cast("double")


def timestamp_value(v: Column) -> Column:
    """A date-time text read as timestamp_ntz; impossible dates and year 0000 give NULL."""
    return F.when(F.substring(v, 1, 4) != "0000", v.try_cast("timestamp_ntz"))
