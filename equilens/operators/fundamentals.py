"""Fundamentals tables from parsed pages: page choice, summary, earnings and ownership.

Input is the output of :func:`equilens.operators.html_pages.page_parts`
(one row per page with small arrays).  Page choice is one equi-join of the
listed symbols' candidate keys to the best usable page per key; the summary
is a pure projection over the chosen page's label/value arrays; earnings and
ownership explode the chosen page's grid and keep the first row per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equilens.functions.numeric import parse_amount, parse_rating
from equilens.functions.text import GENERIC_PAGE_TITLE, INDEX_SYMBOL, remove_spaces, strip_affix

# The 22 summary labels of the fundamentals page, in page order, with their column names.
SUMMARY_LABELS = [
    ("Market Capitalization", "market_capitalization"),
    ("Sales", "sales"),
    ("Shares in Float", "shares_in_float"),
    ("No of Funds", "no_of_funds"),
    ("Shares held by Funds", "shares_held_by_funds"),
    ("Yield", "yield"),
    ("Book Value", "book_value"),
    ("U/D Vol Ratio", "u_d_vol_ratio"),
    ("LTDebt/Equity", "ltdebt_equity"),
    ("Alpha", "alpha"),
    ("Beta", "beta"),
    ("Master Score", "master_score"),
    ("EPS Rating", "eps_rating"),
    ("Price Strength", "price_strength"),
    ("Acc/Dis Rating", "buyers_demand"),
    ("Group Rank", "group_rank_out_of_197"),
    ("EPS Growth Rate", "eps_growth_rate"),
    ("Earnings Stability", "earnings_stability"),
    ("P/E Ratio", "pe_ratio"),
    ("5-Year P/E Range", "5years_pe_range"),
    ("Return on Equity", "return_on_equity"),
    ("Cash Flow (INR)", "cash_flow"),
]
RATING_COLUMNS = {"master_score", "eps_rating", "price_strength", "group_rank_out_of_197", "earnings_stability", "pe_ratio"}
# Currency prefix on amounts, and the suffix on the group rank.
INR_PREFIX = "INR "
GROUP_RANK_SUFFIX = " of 197"

# Ownership columns: (column name, owner text with spaces removed).
OWNER_COLUMNS = [
    ("FinancialInstitutions_Banks", "FinancialInstitutions/Banks"),
    ("ForeignPortfolioInvestors", "ForeignPortfolioInvestors"),
    ("IndividualInvestors", "IndividualInvestors"),
    ("InsuranceCompanies", "InsuranceCompanies"),
    ("MutualFunds", "MutualFunds"),
    ("Others", "Others"),
    ("Promoters", "Promoters"),
]
NO_DATA = "No Data"
EARNINGS_COLUMNS = ["quarter", "eps", "eps_pct_chg", "sales_in_cr", "sales_pct_chg"]


# -- page-level facts --------------------------------------------------------


def is_usable(parts: DataFrame | None = None) -> Column:
    """Non-null HTML whose first title is not the site's generic not-found title."""
    return F.col("has_html") & ~F.col("title").eqNullSafe(GENERIC_PAGE_TITLE)


def no_ownership() -> Column:
    second_header = F.get(F.get(F.col("ownership_rows"), 0), 1)
    return ~F.col("has_ownership_table") | F.coalesce(second_header == NO_DATA, F.lit(False))


def page_titles(parts: DataFrame) -> DataFrame:
    return parts.where("has_html").select("load_seq", "page_key", "title")


def usable_pages(parts: DataFrame) -> DataFrame:
    return parts.where(is_usable()).select("load_seq", "page_key", no_ownership().alias("no_ownership"))


def page_rejects(parts: DataFrame) -> DataFrame:
    """Pages that yield no data, each with the first failing reason."""
    reason = (
        F.when(~F.col("has_html"), "no_html")
        .when(F.col("title") == GENERIC_PAGE_TITLE, "generic_title")
        .when(F.size("labels") != F.size("values"), "label_value_mismatch")
        .when(~F.col("has_earnings_table"), "no_earnings_table")
    )
    return parts.select("load_seq", "page_key", reason.alias("reason")).where(F.col("reason").isNotNull())


def summary_label_values(parts: DataFrame) -> DataFrame:
    """Long (pos, label, value) rows of usable pages whose label and value counts agree."""
    ok = parts.where(is_usable() & (F.size("labels") == F.size("values")))
    pairs = ok.select("load_seq", "page_key", F.posexplode(F.arrays_zip("labels", "values")).alias("i", "pair"))
    return pairs.select(
        "load_seq",
        "page_key",
        (F.col("i") + 1).cast("int").alias("pos"),
        F.col("pair.labels").alias("label"),
        F.col("pair.values").alias("value"),
    )


# -- page choice -------------------------------------------------------------


def resolve_pages(universe: DataFrame, parts: DataFrame) -> DataFrame:
    """Each listed row's page: its symbol's usable page, else its security code's.

    The lowest ``load_seq`` wins among usable pages of one key.  The best page
    per key is a small aggregate (one row per key), and the listed rows join
    it through an exploded (key, priority) candidate list.
    """
    best = parts.where(is_usable()).groupBy("page_key").agg(F.min("load_seq").alias("load_seq"))
    listed = universe.where(F.col("symbol") != INDEX_SYMBOL)
    keys = F.array(
        F.struct(F.col("symbol").alias("key"), F.lit(1).alias("priority"), F.lit("symbol").alias("via")),
        F.struct(F.col("security_code").alias("key"), F.lit(2).alias("priority"), F.lit("code").alias("via")),
    )
    cands = listed.select("ordinal", "symbol", F.explode(keys).alias("c")).select(
        "ordinal", "symbol", F.col("c.key").alias("page_key"), "c.priority", "c.via"
    )
    hits = cands.where(F.col("page_key").isNotNull()).join(best, "page_key", "inner")
    chosen = hits.groupBy("ordinal", "symbol").agg(
        F.min_by(F.struct("load_seq", "via"), F.col("priority")).alias("page")
    )
    return chosen.select("ordinal", "symbol", "page.load_seq", "page.via")


def chosen_pages(resolved: DataFrame) -> DataFrame:
    """One page per distinct symbol: a symbol page beats a code page, then the lowest ``load_seq``."""
    rank = F.struct(F.when(F.col("via") == "symbol", 1).otherwise(2), F.col("load_seq"))
    agg = resolved.groupBy("symbol").agg(F.min_by("load_seq", rank).alias("load_seq"))
    return agg.select(F.col("symbol").alias("stock_name"), "load_seq")


def _with_page(chosen: DataFrame, parts: DataFrame, *cols: str) -> DataFrame:
    return chosen.join(parts.select("load_seq", *cols), "load_seq", "inner")


# -- summary -----------------------------------------------------------------


def _label_value(label: str) -> Column:
    # First (lowest position) occurrence wins; a missing label gives null.
    return F.get(F.col("values"), F.array_position(F.col("labels"), F.lit(label)).cast("int") - 1)


def _clean_summary(name: str, raw: Column) -> Column:
    if name in ("market_capitalization", "sales"):
        return strip_affix(raw, INR_PREFIX)
    if name == "group_rank_out_of_197":
        return parse_rating(strip_affix(raw, GROUP_RANK_SUFFIX))
    if name in RATING_COLUMNS:
        return parse_rating(raw)
    return raw


def extract_summary(chosen: DataFrame, parts: DataFrame) -> DataFrame:
    """One row per chosen page whose label and value counts agree, 22 cleaned columns."""
    pages = _with_page(chosen, parts, "labels", "values").where(F.size("labels") == F.size("values"))
    return pages.select(
        "stock_name", *[_clean_summary(name, _label_value(label)).alias(name) for label, name in SUMMARY_LABELS]
    )


# -- earnings ----------------------------------------------------------------


def earnings_rows(chosen: DataFrame, parts: DataFrame) -> DataFrame:
    """Grid rows after the header, last cell dropped, with their page position ``row_pos``."""
    pages = _with_page(chosen, parts, "earnings_rows")
    rows = pages.select("stock_name", F.posexplode("earnings_rows").alias("row_pos", "cells")).where("row_pos > 0")
    kept = F.when(F.size("cells") > 0, F.slice("cells", 1, F.size("cells") - 1)).otherwise(F.array())
    rows = rows.withColumn("cells", kept)
    return rows.select("stock_name", "row_pos", *[F.get("cells", i).alias(c) for i, c in enumerate(EARNINGS_COLUMNS)])


def first_earnings(chosen: DataFrame, parts: DataFrame) -> DataFrame:
    """The first grid row per (stock, quarter) in page order, with its ``row_pos``."""
    rows = earnings_rows(chosen, parts)
    first = rows.groupBy("stock_name", "quarter").agg(
        F.min_by(F.struct("row_pos", *EARNINGS_COLUMNS[1:]), F.col("row_pos")).alias("r")
    )
    return first.select(
        "stock_name", "quarter", *[F.col(f"r.{c}").alias(c) for c in EARNINGS_COLUMNS[1:]], F.col("r.row_pos").alias("row_pos")
    )


def extract_earnings(chosen: DataFrame, parts: DataFrame) -> DataFrame:
    """Quarterly earnings, the first row per (stock, quarter) in page order."""
    return first_earnings(chosen, parts).drop("row_pos")


def earnings_amounts(earnings: DataFrame) -> DataFrame:
    """EPS and sales as numbers: blanks count as zero, commas are dropped."""
    return earnings.select(
        "stock_name", "quarter", parse_amount("eps").alias("eps"), parse_amount("sales_in_cr").alias("sales_in_cr")
    )


# -- ownership ---------------------------------------------------------------


def ownership_cells(chosen: DataFrame, parts: DataFrame) -> DataFrame:
    """(owner, quarter, percentage) cells with their page position, first per key."""
    pages = _with_page(chosen, parts, "ownership_rows").withColumn("headers", F.get("ownership_rows", 0))
    pages = pages.where(~F.coalesce(F.get("headers", 1) == NO_DATA, F.lit(False)))
    rows = pages.select("stock_name", "headers", F.posexplode("ownership_rows").alias("row_pos", "cells")).where(
        "row_pos > 0"
    )
    n = F.greatest(F.size("headers"), F.size("cells"))
    zipped = F.arrays_zip(F.slice("headers", 2, n).alias("quarter"), F.slice("cells", 2, n).alias("percentage"))
    cells = rows.select(
        "stock_name",
        "row_pos",
        F.get("cells", 0).alias("owner"),
        F.posexplode(zipped).alias("cell_pos", "cell"),
    ).select(
        "stock_name", "owner", "row_pos", "cell_pos", F.col("cell.quarter").alias("quarter"), F.col("cell.percentage").alias("percentage")
    )
    cells = cells.where(F.col("quarter").isNotNull() & F.col("percentage").isNotNull() & F.col("owner").isNotNull())
    first = cells.groupBy("stock_name", "owner", "quarter").agg(
        F.min_by(F.struct("row_pos", "cell_pos", "percentage"), F.struct("row_pos", "cell_pos")).alias("c")
    )
    return first.select("stock_name", "owner", "quarter", "c.row_pos", "c.cell_pos", "c.percentage")


def ownership_long(cells: DataFrame) -> DataFrame:
    return cells.select("stock_name", "owner", "quarter", "percentage")


def ownership_wide(cells: DataFrame) -> DataFrame:
    """Pivoted ownership with ``quarter_pos``, the quarter's column position on the page."""
    key = remove_spaces(F.col("owner"))
    order = F.struct("row_pos", "cell_pos")
    aggs = [F.min_by(F.col("percentage"), F.when(key == text, order)).alias(name) for name, text in OWNER_COLUMNS]
    wide = cells.groupBy("stock_name", "quarter").agg(*aggs, F.min("cell_pos").alias("quarter_pos"))
    return wide.select(
        F.col("stock_name").alias("StockName"),
        F.col("quarter").alias("Quarter"),
        *[name for name, _ in OWNER_COLUMNS],
        "quarter_pos",
    )


def ownership_table(cells: DataFrame) -> DataFrame:
    """One row per (stock, quarter) with one column per owner type; other owners are dropped."""
    return ownership_wide(cells).drop("quarter_pos")


def stock_profiles(summary: DataFrame, earnings: DataFrame, ownership: DataFrame, bounds: DataFrame) -> DataFrame:
    """One row per summarised stock: dashboard metrics, earnings and ownership lists, chart bounds.

    ``earnings`` carries ``row_pos`` and ``ownership`` carries ``quarter_pos``
    so the lists keep page order.  Each list is per stock and bounded by the
    quarters one page shows, so collecting it never gathers an unbounded group.
    """
    quarters = earnings.groupBy(F.col("stock_name").alias("STOCK")).agg(
        F.sort_array(F.collect_list(F.struct("row_pos", *EARNINGS_COLUMNS))).alias("e")
    )
    quarters = quarters.select("STOCK", F.transform("e", lambda x: x.dropFields("row_pos")).alias("earnings"))
    owners = ownership.groupBy(F.col("StockName").alias("STOCK")).agg(
        F.sort_array(F.collect_list(F.struct("quarter_pos", "Quarter", *[n for n, _ in OWNER_COLUMNS]))).alias("o")
    )
    owners = owners.select("STOCK", F.transform("o", lambda x: x.dropFields("quarter_pos")).alias("ownership"))
    chart = bounds.select(F.col("stock").alias("STOCK"), "min_close", "max_close", "max_volume", "volume_axis_max")
    base = serving_view(summary, SUMMARY_VIEW)
    return base.join(quarters, "STOCK", "left").join(owners, "STOCK", "left").join(chart, "STOCK", "left")


# -- serving views -----------------------------------------------------------

EARNINGS_VIEW = {
    "stock_name": "STOCK",
    "quarter": "QUARTER",
    "eps": "EPS",
    "eps_pct_chg": "EPS_PCT_CHG",
    "sales_in_cr": "SALES_IN_CRORE",
    "sales_pct_chg": "SALES_PCT_CHG",
}
OWNERSHIP_VIEW = {
    "StockName": "STOCK",
    "Quarter": "QUARTERS",
    "FinancialInstitutions_Banks": "FinancialInstitutions_and_Banks",
    **{name: name for name, _ in OWNER_COLUMNS[1:]},
}
SUMMARY_VIEW = {
    "stock_name": "STOCK",
    "market_capitalization": "Market_Capitalization",
    "sales": "Sales",
    "shares_in_float": "Shares_in_Float",
    "no_of_funds": "No_of_Funds",
    "shares_held_by_funds": "Shares_held_by_Funds",
    "master_score": "Master_Score",
    "eps_rating": "EPS_Rating",
    "price_strength": "Price_Strength",
    "buyers_demand": "Buyers_Demand",
    "group_rank_out_of_197": "Group_Rank_197",
    "pe_ratio": "PE_Ratio",
    "return_on_equity": "Return_on_Equity",
    "cash_flow": "Cash_Flow",
    "book_value": "Book_Value",
}


def serving_view(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Project and rename to the dashboard's column names."""
    return df.select(*[F.col(src).alias(dst) for src, dst in columns.items()])


def complete_rows(df: DataFrame) -> DataFrame:
    """Rows with no null field; empty texts are not null and stay."""
    return df.na.drop("any")
