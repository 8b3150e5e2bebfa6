"""Scalar column functions, all JVM-side expressions inside whole-stage codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

QUANTUM = 0.01


def nan_to_null(c: Column) -> Column:
    """Treat NaN as missing: ``NaN`` becomes NULL, everything else passes."""
    return F.when(~F.isnan(c), c)


def floor_divide(c: Column, step: float = QUANTUM) -> Column:
    """Python float ``x // step``: the floor of the exact quotient of x by the double ``step``.

    ``floor(x / step)`` and ``floor(x * 100)`` both miss where the rounded quotient
    crosses an integer; subtracting the exact IEEE remainder first keeps the quotient
    an exact integer, so ``1 // 0.01`` is 99 as in float64 arithmetic.
    """
    s = F.lit(float(step))
    r = c % s
    return (F.round((c - r) / s) - F.when(r < 0, F.lit(1.0)).otherwise(F.lit(0.0))).cast("double")


def denoise_value(c: Column, scale: int = 100) -> Column:
    """Recover the integer under hundredths-plus-noise: ``floor(x * 100)`` in double; NaN and NULL give NULL."""
    return F.floor(nan_to_null(c.cast("double")) * F.lit(float(scale))).cast("double")


def clip(c: Column, lo: float = 0.0, hi: float = 1.0) -> Column:
    """Bound to [lo, hi]; NULL stays NULL (``greatest``/``least`` would skip it)."""
    return F.when(c.isNull(), None).when(c < lo, F.lit(lo)).when(c > hi, F.lit(hi)).otherwise(c)


def threshold_flag(c: Column, t: float = 0.5) -> Column:
    """Strict ``c > t`` vote; NULL and NaN vote no."""
    return F.coalesce((c > F.lit(t)) & ~F.isnan(c), F.lit(False))


def md5_hex(c: Column) -> Column:
    return F.md5(c.cast("string"))


def md5_prefix_long(c: Column, digits: int = 15) -> Column:
    """Integer value of the first ``digits`` hex digits of MD5 (60 bits for 15 digits), as a long."""
    return F.conv(F.substring(F.md5(c.cast("string")), 1, digits), 16, 10).cast("long")


def seeded_hash(key: Column, seed: int) -> Column:
    """Reproducible 60-bit hash of ``'<seed>:<key>'`` -- depends only on the key and the seed."""
    return md5_prefix_long(F.concat(F.lit(f"{seed}:"), key.cast("string")))


def model_name(src_file: Column) -> Column:
    """File name without directory and ``.csv`` ending."""
    base = F.element_at(F.split(src_file, "/"), -1)
    return F.regexp_replace(base, r"\.csv$", "")


def year_month(d: Column) -> Column:
    return F.date_format(d, "yyyy-MM")


def weekday_monday0(d: Column) -> Column:
    """Monday 0 .. Sunday 6."""
    return F.weekday(d)
