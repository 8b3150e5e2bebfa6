"""Statistics of each customer's statements, taken from whole histories.

Spark clusters the statements by customer and sorts them by date.  Batches of
complete histories then become one array of statistics per customer, so only
whole statements are shuffled and sorted, never a row for each value.  An array
is a customer's row of a model matrix; :func:`feature_rows` gives the same
numbers as one row per feature.

A very long history is worked on a few columns at a time, so the memory of a
task hardly grows with its longest history.

In an array, NULL is a missing value and NaN a feature that the customer has
no row for.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskpanel.functions.scalar import QUANTUM
from riskpanel.spec import DATE, KEY, STATEMENT_ID

REPORTED = {"last_row": "last", "last_rank": "last", "rows": "count"}
EXACT = float(1 << 53)  # whole numbers below are exact in double
CELLS = 1 << 21  # values of the statements at hand that are worked on at a time


@dataclass(frozen=True)
class Block:
    """Some statistics of some columns.

    ``zero_filled`` columns count missing values as 0.  ``recent`` keeps only
    the last statements by date, tied dates together.  ``changes`` takes each
    value's difference from the previous statement.  With ``codes``, every
    (column, value) pair is an indicator of its own, named in ``names``.
    """

    names: tuple[str, ...]
    columns: tuple[str, ...]
    stats: tuple[str, ...]
    zero_filled: frozenset[str] = field(default_factory=frozenset)
    recent: int | None = None
    changes: bool = False
    codes: tuple[float, ...] | None = None
    quantised: bool = False

    @property
    def pairs(self) -> list[tuple[str, str]]:
        return [(name, REPORTED.get(stat, stat)) for stat in self.stats for name in self.names]


def feature_pairs(blocks: Sequence[Block]) -> list[tuple[str, str]]:
    """(feature, stat) of every place of the arrays."""
    return [pair for block in blocks for pair in block.pairs]


class Histories:
    """Complete, sorted histories: ``values`` has a row for each column, ``starts`` each customer's first statement."""

    def __init__(self, values: np.ndarray, starts: np.ndarray, ordered: np.ndarray):
        self.values, self.starts, self.ordered = values, starts, ordered
        self.sizes = np.diff(starts, append=values.shape[1])
        self.known = ~np.isnan(values)
        self.count = self._reduce(np.add, self.known.astype(np.float64))

    def _reduce(self, how: np.ufunc, values: np.ndarray) -> np.ndarray:
        return how.reduceat(values, self.starts, axis=1) if len(self.starts) else np.empty((len(values), 0))

    def _spread(self, values: np.ndarray) -> np.ndarray:
        return np.repeat(values, self.sizes, axis=1)

    def _taken(self, at: np.ndarray) -> np.ndarray:
        """Values at one statement of each customer and column; missing where that is outside."""
        inside = (at >= 0) & (at < self.values.shape[1])
        return np.where(inside, np.take_along_axis(self.values, np.where(inside, at, 0), 1), np.nan)

    def total(self) -> np.ndarray:
        return self._reduce(np.add, np.where(self.known, self.values, 0.0))

    def mean(self) -> np.ndarray:
        return np.where(self.count > 0, self.total() / self.count, np.nan)

    def std(self) -> np.ndarray:
        """Sample standard deviation of whole numbers, exact before the division and the root."""
        x = np.where(self.known, np.copysign(np.floor(np.abs(self.values) + 0.5), self.values), 0.0)
        n, total, squares = self.count, self._reduce(np.add, x), self._reduce(np.add, x * x)
        spread = n * squares - total * total
        large = np.flatnonzero((n * squares >= EXACT).any(axis=1))
        if len(large):
            whole = np.array([[int(v) for v in row] for row in x[large]], dtype=object)
            sums, m = self._reduce(np.add, whole), n[large].astype(np.int64).astype(object)
            spread[large] = (m * self._reduce(np.add, whole * whole) - sums * sums).astype(np.float64)
        return np.where(n > 1, np.sqrt(spread / (n * (n - 1))), np.nan)

    def last(self) -> np.ndarray:
        return self._taken(self._reduce(np.maximum, np.where(self.known & self.ordered, np.arange(self.values.shape[1]), -1)))

    def first(self) -> np.ndarray:
        n = self.values.shape[1]
        return self._taken(self._reduce(np.minimum, np.where(self.known & self.ordered, np.arange(n), n)))

    def last_row(self) -> np.ndarray:
        at = self._reduce(np.maximum, np.where(self.ordered, np.arange(self.values.shape[1]), -1)[None])
        return self._taken(np.repeat(at, len(self.values), axis=0))

    def last_rank(self) -> np.ndarray:
        """Percentile rank of the last value among the customer's own; ties share their mean rank."""
        last = self._spread(self.last())
        below, ties = (self._reduce(np.add, how(self.values, last).astype(np.float64)) for how in (np.less, np.equal))
        return np.where(ties > 0, (below + 1 + (ties - 1) / 2) / self.count, np.nan)

    def ranks(self) -> np.ndarray:
        """Percentile rank of every value among the customer's own; ties share their mean rank."""
        n = self.values.shape[1]
        owner, found = np.repeat(np.arange(len(self.starts)), self.sizes), np.full(self.values.shape, np.nan)
        first = np.repeat(self.starts, self.sizes)
        for i, values in enumerate(self.values):
            order = np.lexsort((values, owner))
            x = values[order]
            new = np.flatnonzero(np.append(True, (x[1:] != x[:-1]) | (owner[1:] != owner[:-1]))) if n else np.empty(0, int)
            ties = np.diff(new, append=n)
            rank = np.repeat(new + 1 + (ties - 1) / 2, ties) - first
            found[i, order] = np.where(np.isnan(x), np.nan, rank / np.repeat(self.count[i], self.sizes))
        return found

    def nunique(self) -> np.ndarray:
        owner, found = np.repeat(np.arange(len(self.starts)), self.sizes), []
        for values in self.values:
            order = np.lexsort((values, owner))
            x = values[order]
            new = ~np.isnan(x)
            new[1:] &= (x[1:] != x[:-1]) | (owner[1:] != owner[:-1])
            found.append(new)
        return self._reduce(np.add, np.array(found).reshape(self.values.shape).astype(np.float64))

    def lag_div(self) -> np.ndarray:
        first = self.first()
        return np.where(first != 0, self.last() / first, np.nan)

    def statistic(self, stat: str) -> np.ndarray:
        simple = {
            "sum": self.total, "count": lambda: self.count, "rows": lambda: self.sizes[None].astype(np.float64),
            "min": lambda: self._reduce(np.fmin, self.values), "max": lambda: self._reduce(np.fmax, self.values),
            "lag_sub": lambda: self.last() - self.first(),
        }
        return (simple.get(stat) or getattr(self, stat))()


def quantised(values: np.ndarray, step: float = QUANTUM) -> np.ndarray:
    """Float ``//``, as :func:`riskpanel.functions.scalar.floor_divide`."""
    rest = np.fmod(values, step)
    return np.rint((values - rest) / step) - (rest < 0) + 0.0


def recent_statements(starts: np.ndarray, days: np.ndarray, k: int) -> np.ndarray:
    """Whether each statement's descending average date rank within the customer is at most ``k``."""
    n = len(days)
    ends = np.repeat(np.append(starts[1:], n), np.diff(starts, append=n))
    new = np.append(True, days[1:] != days[:-1])
    new[starts] = True
    day = np.flatnonzero(new)
    same = np.diff(day, append=n)
    return ends - np.repeat(day, same) - (np.repeat(same, same) - 1) / 2 <= k


def block_values(block: Block, statements: pa.Table, starts: np.ndarray, days: np.ndarray, ordered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A block's statistics, a row for each of its pairs, and which customers have any statement in it."""
    parts = []
    for some in column_slices(len(block.names), len(days)):
        codes = block.codes if block.codes is None else block.codes[some]
        part = replace(block, names=block.names[some], columns=block.columns[some], codes=codes)
        found, present = _values(part, statements, starts, days, ordered)
        parts.append(found.reshape(len(block.stats), -1, len(starts)))
    return np.concatenate(parts, axis=1).reshape(-1, len(starts)), present


def column_slices(columns: int, rows: int) -> list[slice]:
    """Slices of the columns that hold at most ``CELLS`` values each, or one column."""
    width = max(1, CELLS // max(1, rows))
    return [slice(i, i + width) for i in range(0, max(1, columns), width)]


def _values(block: Block, statements: pa.Table, starts: np.ndarray, days: np.ndarray, ordered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """:func:`block_values` of all columns at once."""
    x, present = _matrix(statements, block.columns), np.ones(len(starts), bool)
    empty = [i for i, c in enumerate(block.columns) if c in block.zero_filled]
    x[empty] = np.nan_to_num(x[empty], nan=0.0, posinf=np.inf, neginf=-np.inf)
    if block.recent is not None:
        kept = recent_statements(starts, days, block.recent)
        sizes = np.add.reduceat(kept.astype(np.int64), starts)
        present = sizes > 0
        x, ordered = x[:, kept], ordered[kept]
        starts = (np.cumsum(sizes) - sizes)[present]
    if block.changes:
        x = np.diff(x, axis=1, prepend=np.nan)
        x[:, starts] = np.nan
    if block.codes is not None:
        x = (x == np.array(block.codes)[:, None]).astype(np.float64)
    histories = Histories(x, starts, ordered)
    with np.errstate(invalid="ignore", divide="ignore"):
        found = np.concatenate([histories.statistic(s) for s in block.stats])
        found = quantised(found) if block.quantised else found
    whole = np.full((len(found), len(present)), np.nan)
    whole[:, present] = found
    return whole, present


def complete_histories(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Sorted statements in tables that never cut a customer's history, and the first statement of each customer.

    A history that spans many batches is not copied into one.
    """
    held: list[pa.RecordBatch] = []  # the last customer's statements so far
    for batch in batches:
        if not batch.num_rows:
            continue
        starts, before = first_rows(batch.column(0)), sum(b.num_rows for b in held)
        if held:
            goes_on = held[-1].column(0)[-1].as_py() == batch.column(0)[0].as_py()
            starts = np.append(0, before + starts[int(goes_on) :])
        held.append(batch)
        if len(starts) > 1:
            yield pa.Table.from_batches(held).slice(0, starts[-1]), starts[:-1]
            held = [batch.slice(starts[-1] - before)]
    if held:
        yield pa.Table.from_batches(held), np.zeros(1, np.int64)


def first_rows(keys: pa.Array) -> np.ndarray:
    """Where each run of equal keys begins; missing keys equal each other."""
    ends = pc.run_end_encode(keys).run_ends.to_numpy() if len(keys) else np.empty(0, np.int64)
    return np.append(0, ends)[: len(ends)].astype(np.int64)


def _matrix(statements: pa.Table, columns: Sequence[str]) -> np.ndarray:
    """A row for each column."""
    found = np.empty((len(columns), statements.num_rows))
    for i, column in enumerate(columns):
        found[i] = statements.column(column).to_numpy()
    return found


def history_arrays(
    clustered: DataFrame, blocks: Sequence[Block], pairs: Sequence[tuple[str, str]], missing: float | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Each customer's statistics named in ``pairs`` as ``values``, for statements clustered by customer.

    With ``missing``, that number stands for every missing value.  ``keep``
    columns hold one text per customer.
    """
    at = {pair: i for i, pair in enumerate(feature_pairs(blocks))}
    order = np.array([at[pair] for pair in pairs], np.int64)
    columns = list(dict.fromkeys(c for b in blocks for c in b.columns))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for statements, starts in complete_histories(batches):
            days, known = (statements.column(i).to_numpy() for i in (1, 2))
            parts = [block_values(b, statements, starts, days, known) for b in blocks]
            found = np.concatenate([p for p, _ in parts])[order].T.ravel()
            gone = np.isnan(found)
            if missing is not None:
                out = pa.array(np.where(gone, missing, found))
            else:
                has_row = np.concatenate([np.broadcast_to(has, p.shape) for p, has in parts])[order].T.ravel()
                out = pa.array(found, mask=gone & has_row)
            arrays = pa.ListArray.from_arrays(np.arange(len(starts) + 1, dtype=np.int32) * len(order), out)
            same = [statements.column(i).take(pa.array(starts)).combine_chunks() for i in (0, *range(3, 3 + len(keep)))]
            yield pa.RecordBatch.from_arrays([*same, arrays], [KEY, *keep, "values"])

    day, known = F.coalesce(F.unix_date(DATE), F.lit(-(1 << 31))), F.col(DATE).isNotNull() & F.col(STATEMENT_ID).isNotNull()
    rows = clustered.select(KEY, DATE, STATEMENT_ID, *keep, *columns).sortWithinPartitions(KEY, DATE, STATEMENT_ID)
    rows = rows.select(KEY, day.alias("_day"), known.alias("_known"), *keep, *(F.col(f"`{c}`").cast("double").alias(c) for c in columns))
    return rows.mapInArrow(run, ", ".join(f"{k} string" for k in (KEY, *keep)) + ", values array<double>")


def history_ranks(clustered: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Each statement with its ``values`` of ``columns`` and their percentile ``ranks`` within the customer's history."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for statements, starts in complete_histories(batches):
            n, ordered = statements.num_rows, np.ones(statements.num_rows, bool)
            ranks = np.empty((len(columns), n))
            for some in column_slices(len(columns), n):
                with np.errstate(invalid="ignore", divide="ignore"):
                    ranks[some] = Histories(_matrix(statements, columns[some]), starts, ordered).ranks()
            for rows in column_slices(n, len(columns)):
                part = statements.slice(rows.start, rows.stop - rows.start).combine_chunks()
                offsets = np.arange(part.num_rows + 1, dtype=np.int32) * len(columns)
                values = (_matrix(part, columns), ranks[:, rows])
                lists = [pa.ListArray.from_arrays(offsets, pa.array(x.T.ravel(), from_pandas=True)) for x in values]
                same = [part.column(i).combine_chunks() for i in range(3)]
                yield pa.RecordBatch.from_arrays([*same, *lists], [KEY, STATEMENT_ID, DATE, "values", "ranks"])

    rows = clustered.select(KEY, STATEMENT_ID, DATE, *columns).sortWithinPartitions(KEY)
    rows = rows.select(KEY, STATEMENT_ID, DATE, *(F.col(f"`{c}`").cast("double").alias(c) for c in columns))
    kinds = {f.name: f.dataType.simpleString() for f in rows.schema.fields[:3]}
    return rows.mapInArrow(run, ", ".join(f"{n} {t}" for n, t in kinds.items()) + ", values array<double>, ranks array<double>")


def name_at(names: Sequence[str]) -> Callable[[str], Column]:
    """Column function from a place to its name; the list is a constant of the plan."""
    listed = F.split(F.lit("\n".join(names)), "\n")
    return lambda place: listed[F.col(place)]


def feature_rows(
    arrays: DataFrame, names: Sequence[tuple[str, ...]], keep: Sequence[str] = (KEY,), columns: Sequence[str] = ("feature", "stat")
) -> DataFrame:
    """Arrays to one row per customer and place; ``names`` has the texts of ``columns`` for each place."""
    if not names:
        return arrays.select(*keep, *(F.lit("").alias(c) for c in columns), F.lit(0.0).alias("value")).where("false")
    cells = arrays.select(*keep, F.posexplode("values").alias("_i", "value")).where(~F.coalesce(F.isnan("value"), F.lit(False)))
    texts = [name_at(some)("_i").alias(c) for c, some in zip(columns, zip(*names, strict=True), strict=True)]
    return cells.select(*keep, *texts, "value")
