"""Column expressions shared by every report.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ---------------------------------------------------------------- labels


def norm(c) -> Column:
    """Label comparison form: lower case, outer spaces removed."""
    return F.lower(F.trim(_col(c)))


def is_label(c, value: str) -> Column:
    """``lower(trim(c)) = value`` that is never null."""
    return F.coalesce(norm(c) == F.lit(value), F.lit(False))


def is_yes(c) -> Column:
    return is_label(c, "yes")


def title(c) -> Column:
    """Title case of a trimmed label: 'VISA ' and 'visa' become 'Visa'."""
    return F.initcap(F.lower(F.trim(_col(c))))


def zero_if_null(c) -> Column:
    return F.coalesce(_col(c), F.lit(0))


# ---------------------------------------------------------------- calendar


def iso_weekday(c) -> Column:
    """1 = Monday .. 7 = Sunday."""
    return (F.weekday(_col(c)) + F.lit(1)).cast("int")


def day_name(c) -> Column:
    """English day name of a date or timestamp."""
    return F.date_format(_col(c), "EEEE")


def iso_year(c) -> Column:
    return F.extract(F.lit("YEAROFWEEK"), F.to_date(_col(c))).cast("int")


def iso_week(c) -> Column:
    return F.weekofyear(F.to_date(_col(c))).cast("int")


# Dayparts of a bill by the hour it was opened: (label, sort key, first hour, last hour).
# Hours outside every range (21-23 and 0-5) fall through to Late Night.
DAYPARTS = (
    ("Breakfast/Brunch", 1, 6, 10),
    ("Lunch", 2, 11, 14),
    ("Afternoon", 3, 15, 16),
    ("Dinner", 4, 17, 20),
)
LATE_NIGHT = ("Late Night", 5)


def daypart(hour_col) -> Column:
    h = _col(hour_col)
    expr = None
    for label, _, lo, hi in DAYPARTS:
        cond = h.between(lo, hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(LATE_NIGHT[0]))


def daypart_sort_key(label_col) -> Column:
    c = _col(label_col)
    expr = None
    for label, key, _, _ in DAYPARTS:
        expr = F.when(c == label, F.lit(key)) if expr is None else expr.when(c == label, F.lit(key))
    return expr.when(c == LATE_NIGHT[0], F.lit(LATE_NIGHT[1])).cast("int")


def shift_daypart(hour_col) -> Column:
    """Shift daypart by clock-in hour: before 15 Lunch, 15-16 Transition, else Dinner."""
    h = _col(hour_col)
    return F.when(h < 15, "Lunch").when(h < 17, "Transition").otherwise("Dinner")


def severity_level(rate, threshold: float) -> Column:
    """Normal up to the threshold, Watch up to 1.5 times it, Alert beyond."""
    r = _col(rate)
    return (F.when(r <= threshold, "Normal").when(r <= threshold * 1.5, "Watch")
            .when(r.isNotNull(), "Alert"))


# ---------------------------------------------------------------- arithmetic


def ratio(num, den) -> Column:
    """num / den as double; null when the denominator is 0 or null."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def ratio_or_zero(num, den) -> Column:
    """num / den as double; 0 when the denominator is 0 (kept null when null)."""
    d = _col(den)
    return F.when(d == 0, F.lit(0.0)).otherwise(ratio(num, den))


def sum0(c) -> Column:
    """Sum that is 0 instead of null over an empty or all-null group."""
    return F.coalesce(F.sum(_col(c)), F.lit(0))


def count_if(cond) -> Column:
    return F.count(F.when(_col(cond), F.lit(1)))


def sum_if(cond, value) -> Column:
    return F.sum(F.when(_col(cond), _col(value)))


def share(c, *by: str) -> Column:
    """c / sum(c) over the given partition (a location by default)."""
    from pyspark.sql import Window

    w = Window.partitionBy(*(by or ("location_id",)))
    return ratio(_col(c), F.sum(_col(c)).over(w))


# ---------------------------------------------------------------- output shape

_SPLIT = re.compile(r",\s*(?![^()<>]*[)>])")


def parse_spec(spec: str) -> list[tuple[str, str]]:
    out = []
    for part in _SPLIT.split(spec.strip()):
        name, typ = part.strip().split(" ", 1)
        out.append((name, typ.strip()))
    return out


def conform(df: DataFrame, spec: str) -> DataFrame:
    """Select exactly the declared output columns, cast to the declared types."""
    return df.select(*[F.col(n).cast(t).alias(n) for n, t in parse_spec(spec)])


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c
