"""Named business measures evaluated at any grain under per-column filters.

A dashboard cell is a grain (``by`` columns) plus filters (``where``). Each
measure is built from a few base aggregates over one fact (bookings or
flights) joined to the dimensions it needs, and a final expression over those
aggregates. ``evaluate_measures`` groups once per fact for all requested
measures, so every measure of a grain shares one scan and one shuffle.

Filter semantics follow the dashboard model:

* a filter reaches only the fact its table relates to (a brand filter does
  not touch flights; calendar filters reach both);
* a measure with a built-in filter on a column (no-shows are
  ``status = 'no_show'``) *replaces* any grouping or filter on that column: such
  base aggregates are computed without that column and joined back null-safely
  on the remaining keys;
* filters of measures built upon each other add up, and on the same column the
  innermost one holds;
* month-to-date, previous-month and per-calendar-day measures choose their
  cells from the calendar and read facts outside the caller's date filter;
* ranks compare a member with every member of its column, ignoring filters on
  that column only.

Counts and ratios of nothing are 0; sums and means of nothing are null.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.numeric import pct_or_zero, safe_divide
from fleetlens.operators.calendar import build_calendar
from fleetlens.operators.joins import attach_row, bounded, broadcast_if_small
from fleetlens.operators.latest import current_bookings, current_customers, current_flights
from fleetlens.operators.ranking import rank_within
from fleetlens.session import checkpoint_root
from fleetlens.sources.tables import Sources

# Dashboard constants.
NO_SHOW_TARGET = 10
ENTERPRISE_GROUP = "Meridia Holdings"
ANC_GROUP = "Grupo Tálamo"
OK_MARK = "✅ "
WARN_MARK = "⚠️ "

CALENDAR_COLUMNS = (
    "date", "year", "month", "month_name", "month_full", "day", "day_of_week", "day_name", "is_weekend",
    "quarter", "week_of_year", "season",
    # Month label yyyy-MM, taken from a fact's own time, so that it also names months outside the calendar.
    "mes",
)
# Dimension columns reachable from each fact: table -> (columns, join key).
BOOKING_DIMENSIONS = {
    "brands": (("brand_name", "brand_group", "priority"), "brand_id"),
    "agencies": (("agency_name", "is_online", "commission_pct"), "agency_id"),
    "vehicle_categories": (("category_name", "daily_rate", "multiplier"), "category_id"),
    "customers": (("first_name", "last_name", "email", "phone"), "customer_id"),
}
FLIGHT_DIMENSIONS = {"airlines": (("airline_code", "airline_name"), "airline_id")}
BOOKING_FACT_COLUMNS = (
    "reservation_id", "brand_id", "customer_id", "category_id", "agency_id", "pickup_datetime", "return_datetime",
    "rental_days", "total_amount", "daily_rate_applied", "status", "is_vip", "is_corporate", "created_at",
)
# Flight columns are exposed with a prefix where a booking column has the same name.
FLIGHT_FACT_COLUMNS = {
    "flight_id": "flight_id", "airline_id": "airline_id", "flight_number": "flight_number", "origin": "origin",
    "arrival_datetime": "arrival_datetime", "is_international": "is_international",
    "passengers_estimated": "passengers_estimated", "passengers_actual": "passengers_actual", "gate": "gate",
    "flight_status": "status",
}


@dataclass
class Star:
    """Current facts, dimensions and calendar that measures are evaluated over."""

    bookings: DataFrame
    flights: DataFrame
    customers: DataFrame
    brands: DataFrame
    vehicle_categories: DataFrame
    agencies: DataFrame
    airlines: DataFrame
    calendar: DataFrame

    @property
    def days(self) -> DataFrame:
        """The calendar with its month labels."""
        return self.calendar.withColumn("mes", F.date_format("date", "yyyy-MM"))

    @classmethod
    def from_sources(cls, spark: SparkSession, data_dir: str, calendar: DataFrame | None = None,
                     materialize: bool = False) -> Star:
        """The star of a data folder. With ``materialize``, the current facts are deduplicated
        once and checkpointed, so evaluating many measures reuses them instead of
        deduplicating the feeds again in every branch of the plan."""
        s = Sources(spark, data_dir)
        bookings = current_bookings(s.reservations).select(*BOOKING_FACT_COLUMNS)
        flights = current_flights(s.flights)
        if materialize:
            checkpoint_root(spark)
            bookings = bookings.checkpoint(eager=True)
            flights = flights.checkpoint(eager=True)
        return cls(
            bookings, flights, current_customers(s.customers),
            s.brands, s.vehicle_categories, s.agencies, s.airlines,
            calendar if calendar is not None else build_calendar(spark),
        )


# --- measure definitions ------------------------------------------------------------------------


@dataclass(frozen=True)
class Base:
    """One base aggregate: ``kind`` over ``column`` of rows meeting ``when`` and every filter.

    A filter (column, value) replaces any grouping or filter of the caller on its column.
    """

    kind: str  # count | sum | nonnull | distinct
    column: str | None = None
    when: Callable[[], Column] | None = None
    filters: tuple[tuple[str, object], ...] = ()


@dataclass(frozen=True)
class Measure:
    name: str
    fact: str  # bookings | flights
    bases: dict[str, Base]
    finish: Callable[[dict[str, Column]], Column]
    kind: str = "plain"  # plain | mtd | prev_month | previous | per_calendar_day | rank
    rank_column: str | None = None
    rank_descending: bool = True
    doc: str = ""


def column_exists(column: str, fact: str) -> bool:
    """Whether a fact can be grouped and filtered by a column."""
    return bool(column_table(column, fact))


def column_table(col: str, fact: str) -> str:
    if col in CALENDAR_COLUMNS:
        return "calendar"
    dims = BOOKING_DIMENSIONS if fact == "bookings" else FLIGHT_DIMENSIONS
    for table, (cols, _) in dims.items():
        if col in cols:
            return table
    facts = BOOKING_FACT_COLUMNS if fact == "bookings" else tuple(FLIGHT_FACT_COLUMNS)
    if col in facts:
        return "fact"
    return ""


MEASURES: dict[str, Measure] = {}


def _m(measure: Measure) -> Measure:
    MEASURES[measure.name] = measure
    return measure


# --- building measures from others --------------------------------------------------------------


def _plain_measure(name: str) -> Measure:
    """The named measure, if it is one of plain aggregates: others cannot be built upon."""
    if MEASURES[name].kind != "plain":
        raise ValueError(f"{name} compares periods or members, so no other measure can be built on it")
    return MEASURES[name]


def derived_measure(name: str, inputs: list[str], fn: Callable[..., Column]) -> Measure:
    """Register a measure computed from other plain measures, all of bookings or all of flights."""
    sources = [_plain_measure(m) for m in inputs]
    # A constant has no aggregates and goes with either fact.
    facts = {m.fact for m in sources if m.bases} or {"bookings"}
    if len(facts) > 1:
        raise ValueError(f"{name} would mix measures of bookings and of flights")
    bases = {f"{i}_{k}": b for i, m in enumerate(sources) for k, b in m.bases.items()}

    def finish(a):
        return fn(*[m.finish({k: a[f"{i}_{k}"] for k in m.bases}) for i, m in enumerate(sources)])

    return _m(Measure(name, facts.pop(), bases, finish))


def filtered_measure(name: str, base: str, column: str, value) -> Measure:
    """``base`` evaluated with ``column = value`` (or one of several values), replacing any grouping or filter on ``column``.

    Filters that ``base`` already has stay, and hold against this one if they are on the same column.
    """
    src = _plain_measure(base)
    if not column_table(column, src.fact):
        raise ValueError(f"{column} is no column of {src.fact}")
    bases = {k: replace(b, filters=tuple({column: value, **dict(b.filters)}.items())) for k, b in src.bases.items()}
    return _m(Measure(name, src.fact, bases, src.finish))


def month_to_date(name: str, base: str) -> Measure:
    """Running total of an additive booking count or revenue from the 1st of the cell's month, under the measure's own filters."""
    src = _plain_measure(base)
    additive = len(src.bases) == 1 and all(b.kind in ("count", "sum") for b in src.bases.values())
    if not additive or src.fact != "bookings":
        raise ValueError("month-to-date needs a measure that is one count or sum of bookings")
    return _m(replace(src, name=name, kind="mtd"))


def previous_month(name: str, base: str) -> Measure:
    """``base`` over the whole month before the cell's first day, be that month in the calendar or not."""
    return _m(replace(_plain_measure(base), name=name, kind="previous"))


def rank_members(name: str, base: str, column: str, descending: bool = True) -> Measure:
    """Rank of each member of ``column`` by ``base`` among all members (filters on ``column`` ignored)."""
    src = _plain_measure(base)
    if not column_table(column, src.fact):
        raise ValueError(f"{column} is no column of {src.fact}")
    return _m(replace(src, name=name, kind="rank", rank_column=column, rank_descending=descending))


# --- the dashboard's measures -------------------------------------------------------------------


_count = Base("count")
_no_shows = Base("count", filters=(("status", "no_show"),))
_amount = Base("sum", "total_amount")
_amount_n = Base("nonnull", "total_amount")

_m(Measure("total_reservations", "bookings", {"n": _count}, lambda a: a["n"], doc="bookings of any status"))
_m(Measure("active_reservations", "bookings", {"n": Base("count", filters=(("status", "activa"),))}, lambda a: a["n"]))
_m(Measure("completed_reservations", "bookings", {"n": Base("count", filters=(("status", "completada"),))},
           lambda a: a["n"]))
_m(Measure("cancelled_reservations", "bookings", {"n": Base("count", filters=(("status", "cancelada"),))},
           lambda a: a["n"]))
_m(Measure("no_shows", "bookings", {"n": _no_shows}, lambda a: a["n"]))
_m(Measure("no_show_pct", "bookings", {"ns": _no_shows, "n": _count}, lambda a: pct_or_zero(a["ns"], a["n"])))
_m(Measure("no_show_target", "bookings", {}, lambda a: F.lit(NO_SHOW_TARGET).cast("long")))
_m(Measure("no_show_loss", "bookings", {"v": Base("sum", "total_amount", filters=(("status", "no_show"),))},
           lambda a: a["v"]))
_m(Measure("total_revenue", "bookings", {"v": _amount}, lambda a: a["v"]))
_m(Measure("avg_daily_revenue", "bookings", {"v": _amount, "slots": Base("distinct", "pickup_datetime")},
           lambda a: safe_divide(a["v"], a["slots"]), doc="revenue / distinct pickup timestamps"))
_m(Measure("avg_ticket", "bookings", {"v": _amount, "k": _amount_n}, lambda a: F.try_divide(a["v"].cast("double"),
                                                                                            a["k"].cast("double"))))
_m(Measure("avg_rental_days", "bookings", {"v": Base("sum", "rental_days"), "n": _count},
           lambda a: F.try_divide(a["v"].cast("double"), a["n"].cast("double"))))
_m(Measure("vip_reservations", "bookings", {"n": Base("count", when=lambda: F.col("is_vip"))}, lambda a: a["n"]))
_m(Measure("corporate_reservations", "bookings", {"n": Base("count", when=lambda: F.col("is_corporate"))},
           lambda a: a["n"]))
_m(Measure("unique_customers", "bookings", {"k": Base("distinct", "customer_id")}, lambda a: a["k"]))
_m(Measure("reservations_mtd", "bookings", {"n": _count}, lambda a: a["n"], kind="mtd"))
_m(Measure("revenue_mtd", "bookings", {"v": _amount}, lambda a: a["v"], kind="mtd"))
_m(Measure("reservations_vs_prev_month", "bookings", {"n": _count}, lambda a: a["n"], kind="prev_month"))
_m(Measure("total_flights", "flights", {"n": _count}, lambda a: a["n"]))
_m(Measure("delayed_flights", "flights", {"n": Base("count", filters=(("flight_status", "delayed"),))},
           lambda a: a["n"]))
_m(Measure("delay_pct", "flights", {"d": Base("count", filters=(("flight_status", "delayed"),)), "n": _count},
           lambda a: pct_or_zero(a["d"], a["n"])))
_m(Measure("total_passengers", "flights", {"v": Base("sum", "passengers_actual")}, lambda a: a["v"]))
for _group, _suffix in ((ENTERPRISE_GROUP, "enterprise"), (ANC_GROUP, "anc")):
    filtered_measure(f"revenue_{_suffix}", "total_revenue", "brand_group", _group)
    filtered_measure(f"no_show_pct_{_suffix}", "no_show_pct", "brand_group", _group)
_m(Measure("daily_occupancy", "bookings", {"n": _count}, lambda a: a["n"], kind="per_calendar_day"))
_m(Measure("brand_revenue_rank", "bookings", {"v": _amount}, lambda a: F.coalesce(a["v"], F.lit(0)),
           kind="rank", rank_column="brand_name"))
_m(Measure("agency_no_show_rank", "bookings", {"ns": _no_shows, "n": _count},
           lambda a: pct_or_zero(a["ns"], a["n"]), kind="rank", rank_column="agency_name"))


def _ratio_text(n: Column, d: Column, k: int) -> Column:
    from fleetlens.functions.numeric import decimal_ratio

    return decimal_ratio(n, d, k, 38).cast(f"decimal(38,{k})").cast("string")


def _labels():
    ns_n = {"ns": _no_shows, "n": _count}

    def vs_target(a):
        text = _ratio_text(a["ns"] * 100, a["n"], 1)
        mark = F.when(a["ns"] * 100 <= a["n"] * NO_SHOW_TARGET, F.lit(OK_MARK)).otherwise(F.lit(WARN_MARK))
        return F.when(a["n"] > 0, F.concat(mark, text, F.lit("%"))).otherwise(F.concat(F.lit(OK_MARK), F.lit("0.0%")))

    def revenue_label(a):
        from fleetlens.functions.numeric import cents

        r = a["v"]
        m = _ratio_text(cents(r), F.lit(100_000_000), 2)
        k = _ratio_text(cents(r), F.lit(100_000), 1)
        return F.when(r >= 1_000_000, F.concat(F.lit("$"), m, F.lit("M"))).otherwise(F.concat(F.lit("$"), k, F.lit("K")))

    def rate_label(a):
        return F.concat(F.coalesce(_ratio_text(a["ns"] * 100, a["n"], 1), F.lit("0.0")), F.lit("%"))

    def ticket_label(a):
        from fleetlens.functions.numeric import cents, decimal_ratio

        t = decimal_ratio(cents(a["v"]), a["k"] * 100, 2, 38)
        return F.concat(F.lit("$"), F.format_number(t, 2))

    _m(Measure("no_show_vs_target", "bookings", ns_n, vs_target))
    _m(Measure("revenue_label", "bookings", {"v": _amount}, revenue_label))
    _m(Measure("no_show_rate_label", "bookings", ns_n, rate_label))
    _m(Measure("avg_ticket_label", "bookings", {"v": _amount, "k": _amount_n}, ticket_label))


_labels()

# Dashboard order of the measures.
MEASURE_ORDER = (
    "total_reservations", "active_reservations", "completed_reservations", "cancelled_reservations", "no_shows",
    "no_show_pct", "no_show_target", "no_show_vs_target", "no_show_loss", "total_revenue", "avg_daily_revenue",
    "avg_ticket", "avg_rental_days", "vip_reservations", "corporate_reservations", "unique_customers",
    "reservations_mtd", "revenue_mtd", "reservations_vs_prev_month", "total_flights", "delayed_flights",
    "delay_pct", "total_passengers", "revenue_enterprise", "revenue_anc", "no_show_pct_enterprise",
    "no_show_pct_anc", "revenue_label", "no_show_rate_label", "avg_ticket_label", "daily_occupancy",
    "brand_revenue_rank", "agency_no_show_rank",
)


# --- evaluation ---------------------------------------------------------------------------------


def _wide(star: Star, fact: str, cols: set[str]) -> DataFrame:
    """The fact with only the dimension columns in ``cols`` attached (left joins: orphans form nulls)."""
    if fact == "bookings":
        df, ts, dims = star.bookings, "pickup_datetime", BOOKING_DIMENSIONS
    else:
        df = star.flights.select(*[F.col(src).alias(name) for name, src in FLIGHT_FACT_COLUMNS.items()])
        ts, dims = "arrival_datetime", FLIGHT_DIMENSIONS
    tables = {column_table(c, fact) for c in cols}
    for table, (dcols, key) in dims.items():
        needed = [c for c in dcols if c in cols]
        if table in tables and needed:
            dim = getattr(star, table)
            if table == "customers":
                df = df.join(dim.select(key, *needed), key, "left")
            else:
                df = df.join(broadcast_if_small(dim.select(key, *needed)), key, "left")
    if "mes" in cols:
        df = df.withColumn("mes", F.date_format(F.to_date(ts), "yyyy-MM"))
    cal_needed = [c for c in CALENDAR_COLUMNS if c in cols and c != "mes"]
    if cal_needed:
        cal = bounded(star.calendar.select(*cal_needed if "date" in cal_needed else ["date", *cal_needed]))
        df = df.withColumn("_d", F.to_date(ts)).join(cal.withColumnRenamed("date", "_d"), "_d", "left")
        df = df.withColumn("date", F.col("_d")) if "date" in cal_needed else df
        df = df.drop("_d")
    return df


def _where_filter(where: dict, skip: set[str] = frozenset()) -> Column:
    cond = F.lit(True)
    for col, val in where.items():
        if col in skip:
            continue
        if isinstance(val, (list, tuple, set, frozenset)):
            cond = cond & F.col(col).isin(*val)
        else:
            cond = cond & (F.col(col) == F.lit(val))
    return cond


def _agg_expr(base: Base, filters: dict) -> Column:
    cond = base.when() if base.when else None
    if filters:
        cond = _where_filter(filters) if cond is None else (cond & _where_filter(filters))
    if base.kind == "count":
        return F.count_if(cond) if cond is not None else F.count(F.lit(1))
    value = F.col(base.column) if cond is None else F.when(cond, F.col(base.column))
    if base.kind == "sum":
        return F.sum(value)
    if base.kind == "nonnull":
        return F.count(value)
    if base.kind == "distinct":
        # A distinct count that counts a null as one more value.
        return F.count_distinct(value) + F.when(
            F.max(F.when(cond if cond is not None else F.lit(True), F.col(base.column).isNull())), F.lit(1)
        ).otherwise(F.lit(0))
    raise ValueError(base.kind)


def _fill(base: Base, col: Column) -> Column:
    return F.coalesce(col, F.lit(0)).cast("long") if base.kind in ("count", "nonnull", "distinct") else col


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    if not keys:
        return _join_single(left, right)
    cond = None
    r = right
    for k in keys:
        r = r.withColumnRenamed(k, f"_r_{k}")
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def _join_single(left: DataFrame, one_row: DataFrame) -> DataFrame:
    return attach_row(left, one_row)


def _plain(star: Star, fact: str, measures: list[Measure], by: list[str], where: dict) -> DataFrame:
    """Plain measures of one fact at grain ``by`` under ``where``."""
    fact_where = {c: v for c, v in where.items() if column_table(c, fact)}
    fixed = {c for m in measures for b in m.bases.values() for c, _ in b.filters}
    wide = _wide(star, fact, set(by) | set(fact_where) | fixed)
    # Aggregates by the columns on which their own filters replace the caller's grouping or filter.
    replacing: dict[frozenset, dict[str, Base]] = {frozenset(): {}}
    for m in measures:
        for k, b in m.bases.items():
            replaced = frozenset(c for c, _ in b.filters if c in by or c in fact_where)
            replacing.setdefault(replaced, {})[f"{m.name}__{k}"] = b
    simple_aggs = [_agg_expr(b, dict(b.filters)).alias(n) for n, b in replacing.pop(frozenset()).items()]
    filtered = wide.filter(_where_filter(fact_where))
    if by:
        out = filtered.groupBy(*by).agg(*simple_aggs) if simple_aggs else filtered.select(*by).distinct()
    else:
        out = filtered.agg(*simple_aggs) if simple_aggs else filtered.agg(F.count(F.lit(1)).alias("_n")).drop("_n")
    for replaced, bases in replacing.items():
        keys = [c for c in by if c not in replaced]
        met = [_where_filter(dict(b.filters)) for b in bases.values()]
        sub = wide.filter(_where_filter(fact_where, skip=replaced) & reduce(or_, met))
        aggs = [_agg_expr(b, dict(b.filters)).alias(n) for n, b in bases.items()]
        part = sub.groupBy(*keys).agg(*aggs) if keys else sub.agg(*aggs)
        out = _null_safe_join(out, part, keys)
    finals = []
    for m in measures:
        cols_of = {k: _fill(b, F.col(f"{m.name}__{k}")) for k, b in m.bases.items()}
        finals.append(m.finish(cols_of).alias(m.name))
    return out.select(*by, *finals)


def value_of_nothing(m: Measure) -> Column:
    """What a measure gives where there are no rows."""
    return m.finish({k: _fill(b, F.lit(None).cast("decimal(12,2)")) for k, b in m.bases.items()})


def _calendar_cells(star: Star, by_cal: list[str], where: dict) -> DataFrame:
    cal_where = {c: v for c, v in where.items() if c in CALENDAR_COLUMNS}
    cal = star.days.filter(_where_filter(cal_where))
    keys = by_cal or []
    agg = [F.min("date").alias("_first"), F.max("date").alias("_last"), F.count(F.lit(1)).alias("_days")]
    return cal.groupBy(*keys).agg(*agg) if keys else cal.agg(*agg)


def _calendar_measures(star: Star, measures: list[Measure], by: list[str], where: dict) -> DataFrame:
    """Month-to-date, previous-month and per-calendar-day measures.

    Cells come from the calendar under its filters (every cell is emitted when
    ``by`` holds only calendar columns); facts are read under the other
    filters only. Facts are reduced to one row per day first; each cell then
    meets at most a month of those rows through equi-joins on the month or day.
    """
    by_cal = [c for c in by if c in CALENDAR_COLUMNS]
    by_other = [c for c in by if c not in CALENDAR_COLUMNS]
    cal_where = {c: v for c, v in where.items() if c in CALENDAR_COLUMNS}
    other_where = {c: v for c, v in where.items() if c not in CALENDAR_COLUMNS and column_table(c, "bookings")}
    cells = bounded(_calendar_cells(star, by_cal, where))
    running = {m.name: next(iter(m.bases.values())) for m in measures if m.kind == "mtd"}
    # A measure's own filter replaces the caller's on that column, so such columns are tested per measure.
    replaced = {c for b in running.values() for c, _ in b.filters}
    if replaced & set(by):
        raise ValueError(f"a month-to-date measure already fixes {', '.join(sorted(replaced & set(by)))}")
    wide = _wide(star, "bookings", set(by_other) | set(other_where) | replaced).filter(_where_filter(other_where, replaced))
    tested = {c: v for c, v in other_where.items() if c in replaced}

    daily = wide.groupBy(F.to_date("pickup_datetime").alias("_day"), *by_other).agg(
        F.count_if(_where_filter(tested)).alias("_n"), *[_agg_expr(b, tested | dict(b.filters)).alias(f"_day_{name}") for name, b in running.items()]
    )
    day_cells = bounded(
        star.days.filter(_where_filter(cal_where)).select(F.col("date").alias("_day"), *by_cal)
    )
    in_cell = daily.join(day_cells, "_day").groupBy(*by_cal, *by_other).agg(F.sum("_n").alias("_cur"))
    keys = by_cal + by_other
    parts = []
    for m in measures:
        if m.kind == "mtd":
            mtd = (
                cells.withColumn("_ms", F.trunc("_last", "month"))
                .join(daily.withColumn("_ms", F.trunc("_day", "month")), "_ms")
                .filter(F.col("_day") <= F.col("_last"))
                .groupBy(*keys)
                .agg(F.sum(f"_day_{m.name}").alias(m.name))
            )
            parts.append((m, mtd, running[m.name].kind == "count"))
        elif m.kind == "prev_month":
            monthly = daily.groupBy(F.trunc("_day", "month").alias("_ms"), *by_other).agg(F.sum("_n").alias("_pm"))
            prev = cells.withColumn("_ms", F.add_months(F.trunc("_first", "month"), -1)).join(monthly, "_ms")
            sparse = in_cell.select(*keys, "_cur", F.lit(None).cast("long").alias("_pm")).unionByName(
                prev.select(*keys, F.lit(None).cast("long").alias("_cur"), "_pm")
            )
            both = sparse.groupBy(*keys).agg(F.max("_cur").alias("_cur"), F.max("_pm").alias("_pm"))
            c = F.coalesce(F.col("_cur"), F.lit(0)).cast("double")
            pm = F.coalesce(F.col("_pm"), F.lit(0)).cast("double")
            parts.append((m, both.select(*keys, F.when(pm == 0, F.lit(0.0)).otherwise((c - pm) / pm).alias(m.name)),
                          False))
        elif m.kind == "per_calendar_day":
            occ = _null_safe_join(in_cell, cells.select(*by_cal, "_days"), by_cal) if by_cal else _join_single(
                in_cell, cells.select("_days"))
            parts.append((m, occ.select(*keys, safe_divide("_cur", "_days").alias(m.name)), False))
    if by_other:
        grid = parts[0][1].select(*keys)
        for _, df, _ in parts[1:]:
            grid = grid.unionByName(df.select(*keys))
        grid = grid.distinct()
    else:
        grid = cells.select(*by_cal)
    result = grid
    for m, df, is_count in parts:
        result = _null_safe_join(result, df, keys) if keys else _join_single(result, df)
        if is_count:
            result = result.withColumn(m.name, F.coalesce(F.col(m.name), F.lit(0)).cast("long"))
        elif m.kind in ("prev_month", "per_calendar_day"):
            result = result.withColumn(m.name, F.coalesce(F.col(m.name), F.lit(0.0)))
    return result


def _previous_months(star: Star, fact: str, measures: list[Measure], by: list[str], where: dict) -> DataFrame:
    """Measures over the whole month before each cell, whatever they are made of.

    Facts are grouped by their own month, under all but the calendar filters; each cell then looks up one month.
    """
    by_cal = [c for c in by if c in CALENDAR_COLUMNS]
    by_other = [c for c in by if c not in CALENDAR_COLUMNS]
    monthly = _plain(star, fact, measures, ["mes", *by_other], {c: v for c, v in where.items() if c not in CALENDAR_COLUMNS})
    before = F.date_format(F.add_months(F.trunc("_first", "month"), -1), "yyyy-MM")
    cells = bounded(_calendar_cells(star, by_cal, where).select(*by_cal, before.alias("_before")))
    joined = monthly.withColumnRenamed("mes", "_before").join(cells, "_before", "inner" if by_other else "right")
    return joined.select(*by, *[m.name for m in measures])


def _members(star: Star, fact: str, column: str) -> tuple[DataFrame, bool]:
    """All values of a column in the table it belongs to, and whether that table is a lookup of fixed size.

    A key belongs to the table that it identifies, so customers without bookings are members too.
    """
    dims = BOOKING_DIMENSIONS if fact == "bookings" else FLIGHT_DIMENSIONS
    table = next((t for t, (_, key) in dims.items() if key == column), column_table(column, fact))
    if table == "fact":
        return _wide(star, fact, {column}).select(column).distinct(), False
    source = star.days if table == "calendar" else getattr(star, table)
    return source.select(column).distinct(), table != "customers"


def ranked_members(star: Star, m: Measure, others: list[str], where: dict) -> DataFrame:
    """(others, column, value, ranking) of the members of ``m.rank_column``, ranked within each combination of ``others``.

    Members without a value count as 0. Those of a lookup are listed for every combination, and
    other members where they have rows: absent ones cannot come before them, as no measure is
    negative. However many members there are, no task holds them all.
    """
    col = m.rank_column
    per_member = _plain(star, m.fact, [replace(m, kind="plain")], [col, *others], {c: v for c, v in where.items() if c != col})
    members, lookup = _members(star, m.fact, col)
    if not others:
        values = _null_safe_join(members, per_member, [col])
    elif lookup:
        listed = members.agg(F.collect_set(col).alias("_members"))
        grid = attach_row(per_member.select(*others).distinct(), listed).select(*others, F.explode("_members").alias(col))
        values = _null_safe_join(grid, per_member, [*others, col])
    else:
        values = per_member
    values = values.select(*others, col, F.coalesce(F.col(m.name), F.lit(0)).alias("value"))
    if lookup:
        order = F.col("value").desc() if m.rank_descending else F.col("value").asc()
        return values.withColumn("ranking", F.rank().over(Window.partitionBy(*others).orderBy(order)).cast("long"))
    return rank_within(values, others, "value", "ranking", m.rank_descending)


def _rank_measure(star: Star, m: Measure, by: list[str], where: dict) -> DataFrame:
    """Rank of each cell's value among all members of ``m.rank_column`` (filters on it ignored)."""
    col = m.rank_column
    others = [c for c in by if c != col]
    ranked = ranked_members(star, m, others, where)
    if col in where:
        ranked = ranked.filter(_where_filter({col: where[col]}))
    if col in by:
        return ranked.select(*by, F.col("ranking").cast("int").alias(m.name))
    where_wo = {c: v for c, v in where.items() if c != col}
    total = _plain(star, m.fact, [replace(m, kind="plain")], others, where_wo).withColumnRenamed(m.name, "_total")
    j = _null_safe_join(ranked.select(*others, "value"), total, others)
    return j.groupBy(*others).agg((F.lit(1) + F.count_if(F.col("value") > F.col("_total"))).cast("int").alias(m.name))


def evaluate_measures(star: Star, names: list[str | Measure] | tuple[str | Measure, ...], by=(), where: dict | None = None) -> DataFrame:
    """Evaluate measures, by name or as they are, at grain ``by`` under ``where`` (column -> value or values)."""
    by = list(by)
    where = dict(where or {})
    chosen = [n if isinstance(n, Measure) else MEASURES[n] for n in names]
    unknown = sorted(c for c in {*by, *where} if not (column_table(c, "bookings") or column_table(c, "flights")))
    if unknown:
        raise ValueError(f"no such column: {', '.join(unknown)}")
    facts = {m.fact for m in chosen}
    if len(facts) > 1 and any(c not in CALENDAR_COLUMNS for c in by):
        raise ValueError("measures of both facts can only be grouped by calendar columns")
    parts = []
    for fact in ("bookings", "flights"):
        plain = [m for m in chosen if m.fact == fact and m.kind == "plain"]
        if plain:
            parts.append(_plain(star, fact, plain, by, where))
        before = [m for m in chosen if m.fact == fact and m.kind == "previous"]
        if before:
            parts.append(_previous_months(star, fact, before, by, where))
    cal = [m for m in chosen if m.kind in ("mtd", "prev_month", "per_calendar_day")]
    if cal:
        parts.append(_calendar_measures(star, cal, by, where))
    for m in chosen:
        if m.kind == "rank":
            parts.append(_rank_measure(star, m, by, where))
    if by and len(parts) > 1:
        keys = parts[0].select(*by)
        for p in parts[1:]:
            keys = keys.unionByName(p.select(*by))
        result = keys.distinct()
        for p in parts:
            result = _null_safe_join(result, p, by)
    else:
        result = parts[0]
        for p in parts[1:]:
            result = _join_single(result, p)
    zero_when_empty = {"mtd": "n", "prev_month": "n", "per_calendar_day": "n"}
    cols = []
    for m in chosen:
        c = F.col(m.name)
        if m.kind == "previous":
            c = F.coalesce(c, value_of_nothing(m))
        if m.kind in zero_when_empty and any(b.kind == "count" for b in m.bases.values()):
            c = F.coalesce(c, F.lit(0).cast("long" if m.kind == "mtd" else "double"))
        cols.append(c.alias(m.name))
    return result.select(*by, *cols)
