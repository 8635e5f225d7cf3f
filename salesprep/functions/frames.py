"""Rolling mean, standard deviation, minimum and maximum over window frames of any width.

Spark recomputes a sliding frame for every row, so a year-long frame costs 365 updates per row.
Here, narrow frames use arithmetic on lag columns shared by all frames of the same column.
Wide frames recursively merge four lagged partial aggregates, each covering a quarter of the
frame, plus any remaining rows, so the cost is logarithmic in the width. Partial aggregates are
merged with the pairwise formula of Chan, Golub and LeVeque (1979), which avoids catastrophic
cancellation.
"""

from collections.abc import Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

# Arguments for successive ``withColumns`` calls. A step may depend on columns from earlier steps.
Steps = list[dict[str, Column]]

MAX_NARROW_FRAME_ROWS = 32
SUBFRAME_COUNT = 4

# Deviations are taken from a value in the frame for numerical stability at large magnitudes.
STATS_FROM_VALUES_SQL = {
    "mean": "try_divide({total}, {n})",
    "std": "sqrt(try_divide(abs({n} * {squares} - pow({distances}, 2)), {n} * ({n} - 1)))",
    "min": "least({values}, NULL)",
    "max": "greatest({values}, NULL)",
}
STATISTICS = tuple(STATS_FROM_VALUES_SQL)
NOT_NULL_INDICATOR_SQL = "if({s} IS NULL, 0D, 1D)"
# Whole-stage codegen would fuse long expressions into a method too large for the JVM to compile.
# This evaluates to zero, but its lambda makes Spark generate small methods for the projection.
CODEGEN_BARRIER_SQL = "aggregate(array(0D), 0D, (zero, unused) -> zero)"

# A summary is a partial aggregate: count, mean, sum of squared deviations, minimum and maximum.
EMPTY_SUMMARY_SQL = "struct(0D AS n, 0D AS mean, 0D AS squares, double(NULL) AS low, double(NULL) AS high)"
STATS_FROM_SUMMARY_SQL = {
    "mean": "if({s}.n > 0, {s}.mean, NULL)",
    "std": "if({s}.n > 1, if({s}.low = {s}.high, 0, sqrt({s}.squares / ({s}.n - 1))), NULL)",
    "min": "{s}.low",
    "max": "{s}.high",
}


class SlidingFrames:
    """Builds the ``steps`` that compute a column's rolling statistics for multiple frame widths.

    Frames end ``lag`` rows before the current row. Helper column names start with ``prefix``.
    """

    def __init__(
        self, value: Column, window: WindowSpec, lag: int, prefix: str
    ) -> None:
        self.value = value
        self.window = window
        self.lag = lag
        self.prefix = prefix
        self.steps: Steps = []
        self._readable_from: dict[str, int] = {}

    def add(self, name: str, statistic: str, width: int) -> None:
        """Add a rolling statistic over ``width`` rows as the column ``name``."""
        if width <= MAX_NARROW_FRAME_ROWS:
            lag_cols = self._values(width)
            latest_col = self._newest()
            deviation = f"coalesce({{s}} - {latest_col}, 0D)"
            formula = STATS_FROM_VALUES_SQL[statistic].format(
                values=", ".join(lag_cols),
                n=_sum_sql(NOT_NULL_INDICATOR_SQL, lag_cols),
                total=_sum_sql("coalesce({s}, 0D)", lag_cols),
                distances=_sum_sql(deviation, lag_cols),
                squares=_sum_sql(f"pow({deviation}, 2)", lag_cols),
            )
            self._put(name, F.expr(f"{formula} - {CODEGEN_BARRIER_SQL}"), latest_col)
        else:
            summary = self._summary(width)
            self._put(
                name,
                F.expr(STATS_FROM_SUMMARY_SQL[statistic].format(s=summary)),
                summary,
            )

    def _values(self, width: int) -> list[str]:
        """Register a lag column for each row of the frame and return the names, oldest first."""
        names = {
            offset: f"{self.prefix}_back_{offset}" for offset in reversed(range(width))
        }
        for offset, name in names.items():
            if name not in self._readable_from:
                self._put(name, F.lag(self.value, self.lag + offset).over(self.window))
        return list(names.values())

    def _newest(self) -> str:
        """Register the last non-null value as of the frame end. Any frame with data contains it."""
        name = f"{self.prefix}_newest"
        if name not in self._readable_from:
            expanding_window = self.window.rowsBetween(
                Window.unboundedPreceding, -self.lag
            )
            self._put(name, F.last(self.value, ignorenulls=True).over(expanding_window))
        return name

    def _summary(self, width: int) -> str:
        name = f"{self.prefix}_{width}"
        if name in self._readable_from:
            return name
        if width <= MAX_NARROW_FRAME_ROWS:
            return self._put(name, self._summarise(self._frame(width)))

        subframe_width, remainder = divmod(width, SUBFRAME_COUNT)
        partials = [self._summary(subframe_width)]
        for k in range(1, SUBFRAME_COUNT):
            lagged = F.coalesce(
                F.lag(partials[0], k * subframe_width).over(self.window),
                F.expr(EMPTY_SUMMARY_SQL),
            )
            partials.append(self._put(f"{name}_part_{k}", lagged, partials[0]))
        if remainder:
            remainder_summary = self._summarise(
                self._frame(remainder, skip=width - remainder)
            )
            partials.append(self._put(f"{name}_rest", remainder_summary, partials[0]))
        total = _sum_sql("{s}.n * {s}.mean", partials)
        count = _sum_sql("{s}.n", partials)
        mean = self._put(
            f"{name}_mean", F.expr(f"{total} / greatest({count}, 1)"), *partials
        )
        return self._put(name, _merge_summaries(partials, mean), mean)

    def _summarise(self, frame: WindowSpec) -> Column:
        count = F.count(self.value).over(frame).cast("double")
        return F.struct(
            count.alias("n"),
            F.zeroifnull(F.avg(self.value).over(frame)).alias("mean"),
            F.zeroifnull(F.var_pop(self.value).over(frame) * count).alias("squares"),
            F.min(self.value).over(frame).alias("low"),
            F.max(self.value).over(frame).alias("high"),
        )

    def _frame(self, width: int, skip: int = 0) -> WindowSpec:
        end = -self.lag - skip
        return self.window.rowsBetween(end - width + 1, end)

    def _put(self, name: str, column: Column, *dependencies: str) -> str:
        """Add a column to the earliest step in which all its dependencies are available."""
        step = max(
            (self._readable_from[dependency] for dependency in dependencies), default=0
        )
        if step == len(self.steps):
            self.steps.append({})
        self.steps[step][name] = column
        self._readable_from[name] = step + 1
        return name


def _sum_sql(template: str, columns: Sequence[str], **format_args: str) -> str:
    return (
        "("
        + " + ".join(template.format(s=column, **format_args) for column in columns)
        + ")"
    )


def _merge_summaries(partials: Sequence[str], mean: str) -> Column:
    squares = "{s}.squares + {s}.n * ({s}.mean - {mean}) * ({s}.mean - {mean})"
    return F.expr(
        f"""struct(
            {_sum_sql("{s}.n", partials)} AS n,
            {mean} AS mean,
            {_sum_sql(squares, partials, mean=mean)} AS squares,
            least({", ".join(f"{partial}.low" for partial in partials)}) AS low,
            greatest({", ".join(f"{partial}.high" for partial in partials)}) AS high)"""
    )
