"""Column functions: mass binning, time conversion, labels and list previews.

Every function returns a built-in Spark ``Column`` expression, so it runs inside
the JVM on whole tables and composes with the DataFrame operators.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Milliseconds per unit for the time axis.
TIME_UNITS = {"millisecond": 1, "second": 1000, "minute": 60000}

# Ellipsis that separates the first and last item of a long list preview (U+2026).
ELLIPSIS = "…"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Floats at or above 2**23 have no fractional part.
_WHOLE_FLOATS = float(2**23)


def nominal_mass(mz) -> Column:
    """Whole-number m/z bin: rounds the float's exact value, halves away from zero.

    42.499996 gives 42.0 and 42.5 gives 43.0; the result stays a float.  A
    float widened to double plus 0.5 is exact below 2**23, so
    ``sign(x) * floor(|x| + 0.5)`` is the exact rounding there; larger floats,
    infinities and NaN are already whole or unrounded and pass through.
    """
    x = _col(mz).cast("double")
    rounded = F.signum(x) * F.floor(F.abs(x) + F.lit(0.5)).cast("double")
    return F.when(F.abs(x) < F.lit(_WHOLE_FLOATS), rounded).otherwise(x).cast("float")


def convert_time(rt_ms, unit: str = "second") -> Column:
    """Retention time in milliseconds, seconds or minutes, as a double."""
    try:
        divisor = TIME_UNITS[unit]
    except KeyError:
        raise ValueError(f"unknown time unit {unit!r}; use one of {sorted(TIME_UNITS)}") from None
    return _col(rt_ms).cast("double") / F.lit(float(divisor))


def format_fixed(x, decimals: int) -> Column:
    """A number written with exactly ``decimals`` decimals, no grouping separators.

    The exact binary value is rounded, halves to even.  Null stays null.  This
    is exact while the text has at most 15 significant digits (all time and
    m/z labels at their usual precisions); longer texts can differ in the last
    digit.
    """
    if not 0 <= decimals <= 16:
        raise ValueError("decimals must be between 0 and 16")
    return F.regexp_replace(F.format_number(_col(x).cast("double"), decimals), ",", "")


def format_time(rt_ms, unit: str = "second", precision: int = 2) -> Column:
    """Time label: the converted time with a fixed number of decimals."""
    return format_fixed(convert_time(rt_ms, unit), precision)


def format_mz(mz, precision: int = 1) -> Column:
    """m/z label with fixed decimals; a null m/z reads ``null``."""
    return F.coalesce(format_fixed(_col(mz), precision), F.lit("null"))


# Magnitude from which the JVM writes floats with an exponent.
_EXPONENT_FROM = 1.0e7
# A float needs at most this many significant digits to read back unchanged.
_FLOAT_DIGITS = 9


def _shortest_scientific(x: Column) -> Column:
    """Fewest significant digits, in scientific notation, that read back as the float ``x``.

    Each candidate rounds the exact binary value to 1..9 digits; the first one
    that parses back to ``x`` is kept.  Written as ``d.dddE[-]n``.
    """
    d = x.cast("double")
    candidates = [F.format_string(f"%.{p - 1}e", d) for p in range(1, _FLOAT_DIGITS + 1)]
    shortest = F.coalesce(*[F.when(c.cast("float") == x, c) for c in candidates])
    with_point = F.regexp_replace(shortest, r"^(-?\d)e", "$1.0e")
    return F.regexp_replace(F.regexp_replace(with_point, r"e\+0*", "E"), r"e-0*", "E-")


def float_label(x) -> Column:
    """Shortest decimal text that reads back as the same float, without exponent.

    ``43.0`` gives ``43``, ``41.25`` gives ``41.25`` and ``1.0E7`` gives
    ``10000000``.  Null stays null.  Below 1e7 Spark's float-to-string cast
    already gives the shortest round-trip digits and only a trailing ``.0`` is
    dropped; from 1e7 up the shortest digits are searched for explicitly and
    the exponent form is written out in full.
    """
    x = _col(x)
    magnitude = F.abs(x.cast("double"))
    large = (magnitude >= F.lit(_EXPONENT_FROM)) & (magnitude != F.lit(float("inf")))
    s = F.when(large, _shortest_scientific(x)).otherwise(x.cast("string"))
    plain = F.regexp_replace(s, r"\.0$", "")
    is_exp = s.rlike(r"E-?\d+$")
    sign = F.regexp_extract(s, r"^(-?)", 1)
    digits = F.concat(
        F.regexp_extract(s, r"^-?(\d)\.", 1),
        F.regexp_replace(F.regexp_extract(s, r"\.(\d+)E", 1), "0+$", ""),
    )
    exp = F.regexp_extract(s, r"E(-?\d+)$", 1)
    exp = F.when(is_exp, exp.cast("int")).otherwise(F.lit(0))
    int_len = exp + F.lit(1)
    rest = F.substring(digits, int_len + F.lit(1), F.length(digits))
    whole = F.when(F.length(digits) <= int_len, F.rpad(digits, int_len, "0")).otherwise(
        F.concat(F.left(digits, int_len), F.lit("."), rest)
    )
    fraction = F.concat(F.lit("0."), F.repeat(F.lit("0"), F.greatest(-exp - F.lit(1), F.lit(0))), digits)
    expanded = F.concat(sign, F.when(exp >= 0, whole).otherwise(fraction))
    return F.when(is_exp, expanded).otherwise(plain)


def list_preview(size, first, last) -> Column:
    """Abbreviate a list to ``[]``, ``[a]``, ``[a, b]`` or ``[a, … z]``.

    ``size`` is the list length, ``first`` and ``last`` the text of its first and
    last items.  A null list (null size) gives null.  Only two items are ever
    formatted, however long the list.
    """
    n = _col(size)
    return (
        F.when(n.isNull(), F.lit(None).cast("string"))
        .when(n == 0, F.lit("[]"))
        .when(n == 1, F.concat(F.lit("["), first, F.lit("]")))
        .when(n == 2, F.concat(F.lit("["), first, F.lit(", "), last, F.lit("]")))
        .otherwise(F.concat(F.lit("["), first, F.lit(f", {ELLIPSIS} "), last, F.lit("]")))
    )


def first_item(arr) -> Column:
    return F.try_element_at(_col(arr), F.lit(1))


def last_item(arr) -> Column:
    return F.try_element_at(_col(arr), F.lit(-1))


def null_as_text(x) -> Column:
    """Plain text of a value, ``null`` for a missing one."""
    return F.coalesce(_col(x).cast("string"), F.lit("null"))


def signal_total(signals, floating: bool = False) -> Column:
    """Sum of the non-null items of a signal list; 0 for an empty list, null for null."""
    zero = F.lit(0.0).cast("double") if floating else F.lit(0).cast("long")
    return F.aggregate(_col(signals), zero, lambda acc, x: acc + F.coalesce(x, F.lit(0)))
