"""The occupancy measure ``k`` and the congestion bands derived from it.

``k`` lands as text. A usable measure is the text with outer spaces removed
when it is a plain decimal (optional minus, digits, optional fraction);
NULL, '', 'nan', '12,5', '1e400' and any other text are missing.

Means are computed from exact sums: each measure is also held as
``decimal(38,12)`` (when it fits without rounding and sums cannot overflow: at most
16 digits before and 12 after the point) and a mean is that exact sum divided by the count. That keeps band edges exact
(a mean of exactly 15 is band 1) and makes results independent of how rows
are partitioned. If any measure of a group has more digits, its mean comes from doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal: optional minus, digits, optional fraction. \z anchors at the
# very end so a trailing newline does not slip through.
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"
# The same, allowing outer spaces, capturing the decimal itself.
_SPACED_DECIMAL = r"^ *(-?[0-9]+(\.[0-9]+)?) *\z"
EXACT_TYPE = "decimal(38,12)"
# Digits before and after the point that a measure may have to be summed exactly.
_EXACT_INT_DIGITS, _EXACT_FRACTION_DIGITS = 16, 12

# Congestion bands of a mean occupancy: [0,15) -> 0, [15,30) -> 1, [30,50) -> 2,
# anything else (negative, >= 50, NULL, NaN) -> 3.
BAND_EDGES = (0.0, 15.0, 30.0, 50.0)
# Map colour of each band: 0 green, 1 yellow, 2 orange, anything else red.
BAND_COLOURS = ("green", "yellow", "orange", "red")

# Columns of a mean accumulator: exact sum, double sum, count, exact count.
SUM_EXACT, SUM_DOUBLE, N_MEASURES, N_EXACT = "_k_sx", "_k_sd", "_k_n", "_k_nx"
MEASURE, MEASURE_EXACT = "_k", "_kx"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def measure_text(k: str | Column = "k") -> Column:
    return F.trim(_c(k))


def is_plain_decimal(text: str | Column) -> Column:
    return _c(text).rlike(PLAIN_DECIMAL)


def measure_digits(k: str | Column = "k") -> Column:
    """The plain decimal inside ``k`` without outer spaces, or '' when there is none."""
    return F.regexp_extract(_c(k), _SPACED_DECIMAL, 1)


def measure(k: str | Column = "k") -> Column:
    """The measure as a double, NULL when missing."""
    digits = measure_digits(k)
    return F.when(digits != "", digits.try_cast("double"))


def cast_measure(df, k: str = "k", strict: bool = False):
    """Replace ``k`` by its measure as a double.

    With ``strict``, a value that is neither missing ('' or NULL) nor a plain
    decimal fails the job (an ANSI cast of the text), so bad feeds stop early;
    otherwise it becomes NULL."""
    if not strict:
        return df.withColumn(k, measure(k))
    text = measure_text(k)
    checked = F.when(F.col(k).isNull() | (text == ""), F.lit(None).cast("double")) \
        .when(is_plain_decimal(text), text.cast("double")) \
        .otherwise(F.raise_error(F.concat(F.lit("not a plain decimal measure: "), F.col(k))).cast("double"))
    return df.withColumn(k, checked)


def drop_blank_measure(df, k: str = "k"):
    """Drop readings whose measure text is NULL or empty."""
    return df.where(F.col(k).isNotNull() & (F.col(k) != ""))


def with_measure(df, k: str = "k"):
    """Add the hidden measure columns used by :func:`mean_sums`."""
    digits = measure_digits(k)
    int_digits = F.length(F.substring_index(F.regexp_replace(digits, "^-", ""), ".", 1))
    point = F.instr(digits, ".")
    fits = (int_digits <= _EXACT_INT_DIGITS) & ((point == 0) | (F.length(digits) - point <= _EXACT_FRACTION_DIGITS))
    return df.withColumns({
        MEASURE: F.when(digits != "", digits.try_cast("double")),
        MEASURE_EXACT: F.when((digits != "") & fits, digits.try_cast(EXACT_TYPE)),
    })


def mean_sums() -> list[Column]:
    """Aggregations that accumulate a mean over rows carrying measure columns."""
    return [F.sum(MEASURE_EXACT).alias(SUM_EXACT), F.sum(MEASURE).alias(SUM_DOUBLE),
            F.count(MEASURE).alias(N_MEASURES), F.count(MEASURE_EXACT).alias(N_EXACT)]


def merge_sums() -> list[Column]:
    """Aggregations that combine accumulators produced by :func:`mean_sums`."""
    return [F.sum(c).alias(c) for c in (SUM_EXACT, SUM_DOUBLE, N_MEASURES, N_EXACT)]


def mean_value() -> Column:
    """The mean of an accumulator: exact when every measure had a decimal form."""
    n = F.col(N_MEASURES)
    # The decimal sum is exact; one correctly rounded division keeps full
    # double precision and lands exactly on band edges (15n / n == 15).
    exact = F.col(SUM_EXACT).cast("double") / n
    return F.when(n == 0, F.lit(None).cast("double")).when(
        F.col(N_EXACT) == n, exact).otherwise(F.col(SUM_DOUBLE) / n)


def risk_band(mean: str | Column) -> Column:
    """Band 0-3 of a mean occupancy; anything outside [0, 50) is 3."""
    m = _c(mean)
    return (F.when((m >= BAND_EDGES[0]) & (m < BAND_EDGES[1]), F.lit(0))
            .when((m >= BAND_EDGES[1]) & (m < BAND_EDGES[2]), F.lit(1))
            .when((m >= BAND_EDGES[2]) & (m < BAND_EDGES[3]), F.lit(2))
            .otherwise(F.lit(3))).cast("int")


def risk_colour(risk: str | Column) -> Column:
    r = _c(risk)
    return (F.when(r == 0, BAND_COLOURS[0]).when(r == 1, BAND_COLOURS[1])
            .when(r == 2, BAND_COLOURS[2]).otherwise(BAND_COLOURS[3]))


def reading_band(k: str | Column = "k") -> Column:
    """Band of a single reading's own measure; NULL when the measure is missing."""
    m = measure(k)
    return F.when(m.isNotNull(), risk_band(m))
