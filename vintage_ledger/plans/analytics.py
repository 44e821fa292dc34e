"""Analyses across vintages, entities and years, beyond the quarterly report set.

All of them are DataFrame-to-DataFrame functions over the ledger.  Vintages
that must be lined up (a year's four reports, a report and its predecessor)
are lined up with one conditional aggregation, after fanning each row out to
the comparisons it takes part in where it plays several roles.  Windows are
partitioned by entity (or finer) and run on aggregated rows, whose number per
entity is bounded by the fiscal-year span and the line catalog.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from ..functions.calendar import month_end
from ..functions.columns import C
from ..model import (BALANCE_SHEET, FLOW_KINDS, FUND_BALANCE, GENERAL_FUND, REVENUE, SPENDING,
                     TOTAL_DISBURSEMENTS, TOTAL_RECEIPTS, TRAN, as_of as to_as_of)
from ..operators import vintages as V
from ..sources.filings import VINTAGE, rank_within_vintage

TOTAL_NAMES = (TOTAL_RECEIPTS, TOTAL_DISBURSEMENTS)


def total_name_of(kind: Column) -> Column:
    return F.when(kind == REVENUE, F.lit(TOTAL_RECEIPTS)).when(
        kind == SPENDING, F.lit(TOTAL_DISBURSEMENTS))


# Reconciliation -------------------------------------------------------------

def total_line_reconciliation(ledger: DataFrame, tolerance: float = 0.0005) -> DataFrame:
    """Months where a statement's total line disagrees with the sum of its category lines.

    The comparison rounds the difference to 9 decimals so that float noise
    from summation order never decides a borderline month.
    """
    is_total = C.name == total_name_of(C.kind)
    g = (ledger.where(C.kind.isin(*FLOW_KINDS))
         .groupBy("entity_id", "fiscal_year", "quarter", "kind", "fiscal_month")
         .agg(F.max(F.when(is_total, C.amount)).alias("total"),
              V.sum_or_zero(F.when(~is_total, C.amount)).alias("line_sum")))
    diff = C.total - C.line_sum
    return (g.withColumn("difference", diff)
            .where(C.difference.isNull()
                   | (F.abs(F.round(C.difference, 9)) > tolerance))
            .select("entity_id", "fiscal_year", "quarter", "kind", "fiscal_month",
                    "total", "line_sum", "difference"))


# Year to date and seasonality -----------------------------------------------

def year_to_date_cash(ledger: DataFrame, as_of) -> DataFrame:
    """Year-to-date total receipts and disbursements against last year's final figures."""
    v = to_as_of(as_of)
    rows = ledger.where(C.kind.isin(*FLOW_KINDS) & C.name.isin(*TOTAL_NAMES))
    cmp = V.compare_to_last_year(rows, v)
    to_date = (Window.partitionBy("entity_id", "name").orderBy("fiscal_month")
               .rangeBetween(Window.unboundedPreceding, 0))
    current = F.coalesce(F.sum("current_amount").over(to_date), F.lit(0.0))
    prior = F.coalesce(F.sum("prior_amount").over(to_date), F.lit(0.0))
    return (cmp.select("entity_id", "name", "fiscal_month",
                       current.alias("ytd_current"), prior.alias("ytd_prior"))
            .select("entity_id", "name", "fiscal_month", "ytd_current", "ytd_prior",
                    (C.ytd_current - C.ytd_prior).alias("ytd_change"),
                    (C.fiscal_month <= v.last_actual_month).alias("is_actual")))


def monthly_seasonality_profile(ledger: DataFrame) -> DataFrame:
    """Average share of the year's total falling in each fiscal month, from final reports.

    A year counts when all twelve months are known and their sum is nonzero.
    """
    rows = ledger.where((C.quarter == 4) & C.kind.isin(*FLOW_KINDS) & C.name.isin(*TOTAL_NAMES))
    year = Window.partitionBy("entity_id", "name", "fiscal_year")
    shares = (rows.select("entity_id", "name", "fiscal_year", "fiscal_month", "amount",
                          F.sum(C.amount).over(year).alias("year_total"),
                          F.count(C.amount).over(year).alias("known_months"))
              .where((C.known_months == 12) & (C.year_total != 0)))
    return (shares.groupBy("entity_id", "name", "fiscal_month")
            .agg(F.count(F.lit(1)).alias("years_used"),
                 F.avg(C.amount / C.year_total).alias("avg_share")))


# Revisions across a year's reports -------------------------------------------

def _quarter_totals(ledger: DataFrame, keys) -> DataFrame:
    """Twelve-month totals of each of a year's four reports, with presence flags."""
    aggs = []
    for q in (1, 2, 3, 4):
        aggs.append(V.sum_or_zero(F.when(C.quarter == q, C.amount)).alias(f"t{q}"))
        aggs.append(F.count(F.when(C.quarter == q, 1)).alias(f"n{q}"))
    return ledger.groupBy(*keys).agg(*aggs)


def revision_size_quantiles(ledger: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate distribution of relative quarter-to-quarter revisions of annual totals.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, built
    partially on every partition, so the six groups never gather their values
    in one place.  ``accuracy`` 10000 bounds the rank error at 0.01% of the count.
    """
    rows = ledger.where(C.kind.isin(*FLOW_KINDS) & C.name.isin(*TOTAL_NAMES))
    t = _quarter_totals(rows, ["entity_id", "name", "fiscal_year"])
    steps = F.array(*[
        F.when((F.col(f"n{q}") > 0) & (F.col(f"n{q - 1}") > 0) & (F.col(f"t{q - 1}") != 0),
               F.struct(F.lit(q).alias("quarter"),
                        ((F.col(f"t{q}") - F.col(f"t{q - 1}")) / F.abs(F.col(f"t{q - 1}")))
                        .alias("value")))
        for q in (2, 3, 4)])
    values = t.select("name", F.explode(F.array_compact(steps)).alias("s"))
    pct = F.percentile_approx("s.value", [0.1, 0.5, 0.9], accuracy)
    return (values.groupBy("name", F.col("s.quarter").alias("quarter"))
            .agg(F.count(F.lit(1)).alias("value_count"), pct.alias("p"))
            .select("name", "quarter", "value_count", C.p[0].alias("p10"),
                    C.p[1].alias("p50"), C.p[2].alias("p90")))


def revision_path(ledger: DataFrame) -> DataFrame:
    """How each month's value of every line moved through its fiscal year's four reports."""
    g = (ledger.groupBy("entity_id", "fiscal_year", "kind", "name", "fiscal_month")
         .agg(*[F.max(F.when(C.quarter == q, C.amount)).alias(f"q{q}_amount")
                for q in (1, 2, 3, 4)]))
    first = F.coalesce(C.q1_amount, C.q2_amount, C.q3_amount)
    return g.select("entity_id", "fiscal_year", "kind", "name", "fiscal_month",
                    "q1_amount", "q2_amount", "q3_amount", "q4_amount",
                    F.floor((C.fiscal_month + 2) / 3).cast("int").alias("is_actual_since"),
                    (C.q4_amount - first).alias("final_minus_first"))


def revision_telescoping(ledger: DataFrame) -> DataFrame:
    """Annual totals of each revenue and spending line in its year's four reports."""
    t = _quarter_totals(ledger.where(C.kind.isin(*FLOW_KINDS)),
                        ["entity_id", "fiscal_year", "kind", "name"])
    all_four = (C.n1 > 0) & (C.n2 > 0) & (C.n3 > 0) & (C.n4 > 0)
    return t.where(all_four).select(
        "entity_id", "fiscal_year", "kind", "name",
        C.t1.alias("q1_total"), C.t2.alias("q2_total"),
        C.t3.alias("q3_total"), C.t4.alias("q4_total"),
        (C.t4 - C.t1).alias("total_revision"))


def quarter_revisions_all_vintages(ledger: DataFrame, filings: DataFrame) -> DataFrame:
    """Revisions since the preceding report for every vintage in the history at once.

    Each ledger row is the current value of its own report and the prior
    value of the next report, so one fan-out and one aggregation give every
    report's comparison.  Reports are the (fiscal_year, quarter) pairs that
    have at least one filing; their number is bounded by four per fiscal year,
    so that list is broadcast.
    """
    next_year = F.when(C.quarter == 4, C.fiscal_year + 1).otherwise(C.fiscal_year)
    next_quarter = F.when(C.quarter == 4, F.lit(1)).otherwise(C.quarter + 1)
    roles = F.array(F.struct(C.fiscal_year.alias("y"), C.quarter.alias("q"),
                             F.lit(True).alias("cur")),
                    F.struct(next_year.alias("y"), next_quarter.alias("q"),
                             F.lit(False).alias("cur")))
    fanned = ledger.select("entity_id", "kind", "name", "fiscal_month", "amount",
                           F.explode(roles).alias("r"))
    reports = F.broadcast(filings.select(C.fiscal_year.alias("y"),
                                         C.quarter.alias("q")).distinct())
    cur = F.col("r.cur")
    g = (fanned.select("entity_id", "kind", "name", "fiscal_month", "amount",
                       F.col("r.y").alias("y"), F.col("r.q").alias("q"), cur.alias("cur"))
         .join(reports, ["y", "q"], "left_semi")
         .groupBy("y", "q", "entity_id", "kind", "name", "fiscal_month")
         .agg(F.max(F.when(C.cur, C.amount)).alias("current_amount"),
              F.max(F.when(~C.cur, C.amount)).alias("prior_amount")))
    return g.select(C.y.alias("fiscal_year"), C.q.alias("quarter"),
                    "entity_id", "kind", "name", "fiscal_month", "current_amount",
                    "prior_amount",
                    (C.current_amount - C.prior_amount).alias("change"))


def projection_error_by_horizon(ledger: DataFrame) -> DataFrame:
    """Accuracy of each entity's Q1-Q3 projections of year-end receipts, disbursements
    and General Fund balance, over all years with both reports."""
    rows = ledger.where((C.kind.isin(*FLOW_KINDS) & C.name.isin(*TOTAL_NAMES))
                        | ((C.kind == FUND_BALANCE) & (C.name == GENERAL_FUND)))
    is_stock = C.name == GENERAL_FUND

    def value(q):
        in_q = C.quarter == q
        flow = F.when(F.count(F.when(in_q, 1)) > 0, V.sum_or_zero(F.when(in_q, C.amount)))
        stock = F.max(F.when((C.quarter == q) & (C.fiscal_month == 12), C.amount))
        return F.when(F.first(is_stock), stock).otherwise(flow)

    per_year = (rows.groupBy("entity_id", "name", "fiscal_year")
                .agg(*[value(q).alias(f"v{q}") for q in (1, 2, 3, 4)]))
    errors = F.array(*[F.struct(F.lit(q).alias("h"), (C.v4 - F.col(f"v{q}")).alias("e"))
                       for q in (1, 2, 3)])
    e = per_year.select("entity_id", "name", "v4", F.explode(errors).alias("x")).where(
        F.col("x.e").isNotNull())
    pct = F.when(C.v4 != 0, F.abs(F.col("x.e")) / F.abs(C.v4) * 100)
    return (e.groupBy("entity_id", "name", F.col("x.h").alias("horizon_quarter"))
            .agg(F.count(F.lit(1)).alias("years"), F.avg("x.e").alias("mean_error"),
                 F.avg(pct).alias("mean_abs_pct_error")))


def largest_revisions(revenue_matrix: DataFrame, spending_matrix: DataFrame,
                      top: int = 100) -> DataFrame:
    """The largest annual revisions of total receipts or disbursements since the last report.

    The ordering with a limit runs as a per-partition top-k merged once, so no
    task sorts all candidates.  Ranks are numbered over the kept rows only.
    """
    candidates = (revenue_matrix.where(C.name == TOTAL_RECEIPTS)
                  .select("entity_id", F.lit(REVENUE).alias("kind"), "name", "change_annual")
                  .unionByName(spending_matrix.where(C.name == TOTAL_DISBURSEMENTS)
                               .select("entity_id", F.lit(SPENDING).alias("kind"), "name",
                                       "change_annual")))
    order = [F.abs(C.change_annual).desc(), C.entity_id.asc(), C.name.asc()]
    kept = candidates.orderBy(*order).limit(top)
    return kept.select(F.row_number().over(Window.orderBy(*order)).alias("revision_rank"),
                       "entity_id", "kind", "name", "change_annual")


# Peers and groups -------------------------------------------------------------

def peer_growth_rank(totals: DataFrame, types: DataFrame, as_of) -> DataFrame:
    """Projected receipts growth of each entity ranked among peers of the same type.

    ``totals`` is ``annual_general_fund_totals``; ``types`` maps entity_id to
    its cleaned entity_type.  There are few types, so a window per type would put
    all its entities in one task.  Entities are ranked within slices of a tenth of
    a percent of growth instead, and the sizes of a type's other slices are added.
    """
    v = to_as_of(as_of)
    t = totals.where((C.name == TOTAL_RECEIPTS) & C.fiscal_year.isin(v.year, v.year - 1))
    g = (t.groupBy("entity_id")
         .agg(F.max(F.when(C.fiscal_year == v.year, C.total)).alias("this_year"),
              F.max(F.when(C.fiscal_year == v.year - 1, C.total)).alias("last_year"))
         .where(C.this_year.isNotNull() & C.last_year.isNotNull()
                & (C.last_year != 0))
         .select("entity_id", ((C.this_year - C.last_year) / C.last_year
                               * 100).alias("growth_pct")))
    ranked = (g.join(types.select("entity_id", "entity_type"), "entity_id")
              .withColumn("slice", F.floor(C.growth_pct * 10)))
    sizes = ranked.groupBy("entity_type", "slice").agg(F.count(F.lit(1)).alias("n"))
    peers = Window.partitionBy("entity_type")
    below = F.sum("n").over(peers.orderBy("slice"))  # with the slice itself
    slices = sizes.select(C.entity_type.alias("type"), C.slice.alias("of"), "n", below.alias("below"),
                          F.sum("n").over(peers).alias("peer_count"))
    near = Window.partitionBy("entity_type", "slice")
    higher = C.peer_count - C.below + F.rank().over(near.orderBy(C.growth_pct.desc())) - 1
    lower = C.below - C.n + F.rank().over(near.orderBy("growth_pct")) - 1
    return (ranked.join(slices, C.entity_type.eqNullSafe(C.type) & (C.slice == C.of))
            .select("entity_id", "entity_type", "growth_pct", "peer_count",
                    (higher + 1).cast("int").alias("growth_rank"),
                    F.when(C.peer_count > 1, lower / (C.peer_count - 1)).otherwise(0.0).alias("pct_rank")))


def group_cash_rollup(vintage_entities: DataFrame, totals: DataFrame, balances: DataFrame,
                      types: DataFrame, as_of) -> DataFrame:
    """This year's receipts, disbursements and end-of-quarter General Fund by type and region.

    ``vintage_entities`` lists the entities with the as-of report.  ``rollup``
    adds the per-type subtotals and the grand total in the same aggregation.
    """
    v = to_as_of(as_of)
    flows = (totals.where((C.fiscal_year == v.year) & C.name.isin(*TOTAL_NAMES))
             .groupBy("entity_id")
             .agg(F.max(F.when(C.name == TOTAL_RECEIPTS, C.total)).alias("revenue"),
                  F.max(F.when(C.name == TOTAL_DISBURSEMENTS, C.total))
                  .alias("expenditures")))
    gf = balances.where(C.fiscal_year == v.year).select("entity_id", "general_fund")
    per_entity = (vintage_entities.select("entity_id").distinct()
                  .join(types, "entity_id")
                  .join(flows, "entity_id", "left").join(gf, "entity_id", "left"))
    return (per_entity.rollup("entity_type", "region_code")
            .agg(F.count(F.lit(1)).alias("entity_count"), F.sum("revenue").alias("revenue"),
                 F.sum("expenditures").alias("expenditures"),
                 F.sum("general_fund").alias("general_fund"),
                 F.grouping("entity_type").alias("g_type"),
                 F.grouping("region_code").alias("g_region"))
            .select("entity_type", "region_code",
                    ((C.g_type == 0) & (C.g_region == 1)).alias("is_subtotal"),
                    (C.g_type == 1).alias("is_total"),
                    "entity_count", "revenue", "expenditures", "general_fund"))


# Borrowing and balances ---------------------------------------------------------

def tran_unrepaid(ledger: DataFrame) -> DataFrame:
    """Entity years whose short-term borrowing was not fully repaid, from final reports.

    Outstanding is compared with 0 after rounding to 6 decimals, so that a
    loan repaid in several parts is not reported because of float noise.
    """
    rows = ledger.where((C.quarter == 4) & (C.kind == BALANCE_SHEET) & (C.name == TRAN))
    g = (rows.groupBy("entity_id", "fiscal_year")
         .agg(V.sum_or_zero(F.when(C.amount > 0, C.amount)).alias("borrowed"),
              (-V.sum_or_zero(F.when(C.amount < 0, C.amount))).alias("repaid")))
    out = C.borrowed - C.repaid
    return (g.withColumn("outstanding", out)
            .where(F.round(C.outstanding, 6) != 0))


def cash_low_point(ledger: DataFrame, as_of) -> DataFrame:
    """Each report's lowest monthly General Fund balance, with and without borrowing held."""
    v = to_as_of(as_of)
    rows = ledger.where(V.vintage_is(v) & (((C.kind == FUND_BALANCE) & (C.name == GENERAL_FUND))
                                           | ((C.kind == BALANCE_SHEET) & (C.name == TRAN))))
    is_gf = C.name == GENERAL_FUND
    months = (rows.groupBy("entity_id", "fiscal_month")
              .agg(F.max(F.when(is_gf, C.amount)).alias("gf"),
                   F.count(F.when(is_gf, 1)).alias("gf_rows"),
                   V.sum_or_zero(F.when(~is_gf, C.amount)).alias("tran")))
    to_date = (Window.partitionBy("entity_id").orderBy("fiscal_month")
               .rangeBetween(Window.unboundedPreceding, 0))
    m = months.select("entity_id", "fiscal_month", "gf", "gf_rows",
                      (C.gf - F.sum("tran").over(to_date)).alias("no_tran"))
    low_nt = F.min(F.when(C.gf.isNotNull(), F.struct(C.no_tran, C.fiscal_month))).alias("low_nt")
    return (m.where(C.gf_rows > 0)
            .groupBy("entity_id")
            .agg(F.min(F.when(C.gf.isNotNull(), F.struct(C.gf, C.fiscal_month))).alias("low"),
                 low_nt, F.count(F.when(C.no_tran < 0, 1)).alias("neg"))
            .where(C.low.isNotNull())
            .select("entity_id", F.col("low.gf").alias("low_balance"),
                    F.col("low.fiscal_month").alias("low_month"),
                    F.col("low_nt.no_tran").alias("low_balance_no_tran"),
                    F.col("low_nt.fiscal_month").alias("low_month_no_tran"),
                    C.neg.alias("months_negative_no_tran")))


# Filings ------------------------------------------------------------------------

def filing_timeliness(filings: DataFrame) -> DataFrame:
    """Days from each report quarter's end to each filing's arrival, and its rank.

    The rank is computed without a per-vintage window (see
    ``rank_within_vintage``); the ledger uses the vintage's latest filing, the
    one ranked last.
    """
    qend = month_end("fiscal_year", C.quarter * 3)
    return (rank_within_vintage(filings)
            .select("filing_id", *VINTAGE, qend.alias("quarter_end"),
                    F.datediff(F.to_date("submitted_at"), qend).alias("days_late"),
                    (C.filing_rank == C.filing_count).alias("is_chosen"), "filing_rank"))


def vintage_completeness(filings: DataFrame, chosen: DataFrame,
                         statements: dict[str, DataFrame]) -> DataFrame:
    """Missing quarterly reports and missing statement months per entity and fiscal year.

    The latest (fiscal_year, quarter) of all filings bounds the expected
    quarters; it is a one-row scalar subquery evaluated once.  Missing months
    are counted from the distinct (table, month) cells of each chosen filing.
    """
    latest = filings.select(F.max(F.struct("fiscal_year", "quarter")).alias("m")).scalar()
    vintages = filings.select(*VINTAGE).distinct()
    filed = vintages.groupBy("entity_id", "fiscal_year").agg(
        F.collect_set("quarter").alias("filed"))
    years = (vintages.groupBy("entity_id")
             .agg(F.min("fiscal_year").alias("lo"), F.max("fiscal_year").alias("hi"))
             .select("entity_id", F.explode(F.sequence("lo", "hi")).alias("fiscal_year")))
    expected = F.array_compact(F.array(*[
        F.when(F.struct(C.fiscal_year.alias("fiscal_year"), F.lit(q).alias("quarter")) <= latest,
               F.lit(q))
        for q in (1, 2, 3, 4)]))
    filed_or_empty = F.coalesce(C.filed, F.array().cast("array<int>"))
    cells = None
    for table, df in statements.items():
        part = (df.where(C.month.between(1, 12))
                .select("filing_id", F.lit(table).alias("t"), "month"))
        cells = part if cells is None else cells.unionByName(part)
    present = cells.groupBy("filing_id").agg(F.count_distinct("t", "month").alias("present"))
    n_tables = len(statements)
    missing = (chosen.join(present, "filing_id", "left")
               .groupBy("entity_id", "fiscal_year")
               .agg(F.sum(12 * n_tables - F.coalesce(C.present, F.lit(0)))
                    .alias("missing_months")))
    base = years.join(filed, ["entity_id", "fiscal_year"], "left").withColumn("exp", expected)
    return (base.join(missing, ["entity_id", "fiscal_year"], "left")
            .select("entity_id", "fiscal_year",
                    F.size(F.array_intersect("exp", filed_or_empty)).cast("int")
                    .alias("quarters_filed"),
                    F.array_sort(F.array_except("exp", filed_or_empty)).alias("missing_quarters"),
                    F.coalesce(C.missing_months, F.lit(0)).cast("long")
                    .alias("missing_months")))
