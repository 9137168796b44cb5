"""Strict number tokens and Java-style double text.

Saved layouts and raw CSV lines carry numbers as text.  A token is a number
when it is an optional sign followed by digits with an optional decimal
point (and more digits) and exponent, or ``NaN`` / ``Infinity``, with optional white space
around it (a carriage return counts as white space).  Anything else is
malformed, which Spark's lenient cast would not tell us.
"""

from __future__ import annotations

import math

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Executors may not have this package installed: ship its Python helpers
# with the task instead of importing them there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Accepted number token: sign, digits, optional point and exponent, or NaN / Infinity.
NUMBER_PATTERN = r"^\s*[+-]?(?:[0-9]+(?:\.[0-9]*)?(?:[eE][+-]?[0-9]+)?|NaN|Infinity)\s*$"


def is_number(token: Column) -> Column:
    """True when ``token`` is a well-formed number; null stays null."""
    return token.rlike(NUMBER_PATTERN)


def to_double(token: Column) -> Column:
    """The token's value, or null when it is not a well-formed number."""
    stripped = F.regexp_replace(token, r"^\s+|\s+$", "")
    return F.when(is_number(token), stripped.try_cast("double"))


def _java_text(value: float) -> str | None:
    """Shortest round-trip decimal of ``value`` laid out as Java prints doubles."""
    if value is None or (isinstance(value, float) and math.isnan(value)):
        return None if value is None else "NaN"
    if math.isinf(value):
        return "Infinity" if value > 0 else "-Infinity"
    if value == 0.0:
        return "-0.0" if math.copysign(1.0, value) < 0 else "0.0"
    digits_exp = repr(abs(value))
    mantissa, _, exp_part = digits_exp.partition("e")
    whole, _, frac = mantissa.partition(".")
    digits = (whole + frac).lstrip("0")
    # Decimal exponent of the first significant digit.
    if exp_part:
        exp10 = int(exp_part) + len(whole) - 1
    elif whole != "0":
        exp10 = len(whole) - 1
    else:
        exp10 = -(len(frac) - len(frac.lstrip("0"))) - 1
    digits = digits.rstrip("0") or "0"
    sign = "-" if value < 0 else ""
    if 1e-3 <= abs(value) < 1e7:
        if exp10 >= 0:
            int_part = digits[: exp10 + 1].ljust(exp10 + 1, "0")
            frac_part = digits[exp10 + 1 :] or "0"
        else:
            int_part = "0"
            frac_part = "0" * (-exp10 - 1) + digits
        return f"{sign}{int_part}.{frac_part}"
    return f"{sign}{digits[0]}.{digits[1:] or '0'}E{exp10}"


@F.pandas_udf(StringType())
def _java_text_udf(values: pd.Series, missing: pd.Series) -> pd.Series:
    # Arrow hands nulls to pandas as NaN, so the null mask travels alongside.
    return pd.Series(
        [None if m else _java_text(float(v)) for v, m in zip(values, missing)],
        dtype=object,
    )


@F.pandas_udf(StringType())
def _java_array_text_udf(values: pd.Series, missing: pd.Series, sep: pd.Series, null_text: pd.Series) -> pd.Series:
    out = []
    for arr, mask, sp, nt in zip(values, missing, sep, null_text):
        if arr is None:
            out.append(None)
            continue
        out.append(sp.join(nt if m else _java_text(float(v)) for v, m in zip(arr, mask)))
    return pd.Series(out, dtype=object)


def java_double_text(value: Column) -> Column:
    """Text of a double as the layouts print it: shortest round-trip digits,
    at least one digit after the point, ``1.0E-4`` form below 0.001 or from
    10^7 on, ``NaN`` for not-a-number; null stays null.

    Spark's own cast uses the JVM's formatter, which on older JVMs can print
    more digits than needed; this helper guarantees the shortest form.
    """
    return _java_text_udf(value, value.isNull())


def java_double_array_text(values: Column, sep: str = ";", null_text: str = "null") -> Column:
    """Join an array of doubles into text, each number as ``java_double_text``
    prints it and each hole as ``null_text``."""
    mask = F.transform(values, lambda v: v.isNull())
    return _java_array_text_udf(values, mask, F.lit(sep), F.lit(null_text))
