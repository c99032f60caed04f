"""What suppliers invoiced: double bookings, invoices against orders, spend over time, where to source next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from procurelens.functions.amounts import share_units
from procurelens.functions.text import fill_dimension, invalid_name_reason
from procurelens.operators.aliases import CANONICAL, VARIATION, clean_aliases, normalize_names
from procurelens.operators.sourcing import project_id_text
from procurelens.plans.spend import AMOUNT, qualified_with_amount

EXACT = DecimalType(38, 9)


def _currency(column: str) -> Column:
    return F.coalesce(F.nullif(F.col(column), F.lit("")), F.lit("USD"))


def _total(amount: str | Column) -> Column:
    return F.coalesce(F.sum(amount), F.lit(0)).cast(EXACT)


def duplicate_invoices(invoices: DataFrame, aliases: DataFrame) -> DataFrame:
    """Invoices that repeat one with a lower id, however number and supplier name were keyed in.

    Client, currency, amount and the letters and digits of the number must agree, and the
    suppliers share a canonical name. Only the lowest and highest id of each such combination are
    gathered; rows are then looked up in the combinations that hold several ids.
    """
    row = ["Invoice_ID", "ClientID", "number", "Currency", "Invoice_Amount"]
    rows = invoices.select(
        "Invoice_ID", "ClientID", F.lower(F.regexp_replace("Invoice_Number", "[^0-9A-Za-z]", "")).alias("number"),
        _currency("Invoice_Currency").alias("Currency"), "Invoice_Amount", F.col("Supplier_Name_Original").alias("raw"))
    rows = rows.where(F.col("ClientID").isNotNull() & (F.col("raw") != "") & (F.col("number") != "") & (F.col("Invoice_Amount") > 0))
    named = normalize_names(rows.distinct(), "raw", clean_aliases(aliases).distinct(), "supplier").select(*row, "supplier")
    same = [*row[1:], "supplier"]
    repeated = (named.groupBy(*same).agg(F.min("Invoice_ID").alias("first"), F.max("Invoice_ID").alias("last"))
                .where("first < last").drop("last"))
    return (named.join(repeated, same).where(F.col("first") < F.col("Invoice_ID"))
            .groupBy(*row).agg(F.min("first").alias("duplicate_of")))


def invoice_order_match(invoices: DataFrame, po: DataFrame) -> DataFrame:
    """Ordered and invoiced value per purchase order and currency, and how they compare.

    Repeated deliveries of a row count once. Both tables are stacked and summed together, so
    orders without invoices and invoices without orders need no join.
    """
    none, zero = F.lit(0), F.lit(0).cast(EXACT)
    ordered = po.distinct().select("PO_Number", _currency("LINE_CURRENCY").alias("Currency"), F.lit(1).alias("line"),
                                   none.alias("invoice"), F.col("Value_PO").alias("order_value"), zero.alias("invoice_value"))
    invoiced = invoices.distinct().select("PO_Number", _currency("Invoice_Currency").alias("Currency"), none.alias("line"),
                                          F.lit(1).alias("invoice"), zero.alias("order_value"), F.col("Invoice_Amount").alias("invoice_value"))
    sums = ordered.unionByName(invoiced).groupBy("PO_Number", "Currency").agg(
        F.sum("line").alias("lines"), F.sum("invoice").alias("invoices"),
        _total("order_value").alias("ordered"), _total("invoice_value").alias("invoiced"))
    in_any_currency = F.sum("lines").over(Window.partitionBy("PO_Number"))
    status = (F.when(F.col("PO_Number").isNull() | (F.col("_lines") == 0), "not ordered")
              .when(F.col("lines") == 0, "other currency").when(F.col("invoices") == 0, "not invoiced")
              .when(F.col("invoiced") < F.col("ordered"), "open").when(F.col("invoiced") == F.col("ordered"), "matched")
              .otherwise("exceeded"))
    return sums.withColumn("_lines", in_any_currency).withColumn("status", status).drop("_lines")


def spend_trend(invoices: DataFrame) -> DataFrame:
    """Monthly spend per subcategory with the rolling year and its change from the year before.

    Months without invoices have no row but count as zero. Windows run over monthly sums, never
    over invoices.
    """
    keys = ["Category", "Subcategory"]
    monthly = (invoices.distinct().where(F.col("Invoice_Date").isNotNull())
               .groupBy(*[fill_dimension(F.col(k)).alias(k) for k in keys],
                        F.trunc(F.col("Invoice_Date").cast("date"), "month").alias("month"))
               .agg(_total("Value_Invoice_USD").alias("spend")))
    by_month = Window.partitionBy(*keys).orderBy(F.year("month") * 12 + F.month("month"))
    year = monthly.withColumns({"_year": F.sum("spend").over(by_month.rangeBetween(-11, 0)),
                                "_before": F.coalesce(F.sum("spend").over(by_month.rangeBetween(-23, -12)), F.lit(0))})
    change = (F.col("_year") - F.col("_before")).cast("double") / F.col("_before").cast("double")
    return year.select(*keys, "month", F.col("spend").cast("double").alias("spend"),
                       F.col("_year").cast("double").alias("spend_year"), F.col("_before").cast("double").alias("spend_year_before"),
                       F.when(F.col("_before") > 0, change).alias("change"))


def yearly_top_suppliers(invoices: DataFrame, aliases: DataFrame, threshold: int = 90) -> DataFrame:
    """Suppliers that make up the top share of a year's invoiced spend, and who entered or left.

    Invoices are summed per raw name before the alias lookup. Suppliers whose share rounds to zero
    are left out before the ordered sum, which bounds what one task sorts for a year.
    """
    named = normalize_names(
        invoices.distinct().where(F.col("Invoice_Date").isNotNull())
        .groupBy(F.year("Invoice_Date").alias("year"), F.col("Supplier_Name_Original").alias("raw"))
        .agg(_total("Value_Invoice_USD").alias("spend")), "raw", clean_aliases(aliases).distinct(), "Supplier_Name_Normalized")
    key = ["year", "Supplier_Name_Normalized"]
    spend = named.groupBy(*key).agg(_total("spend").alias("spend"))
    years = spend.groupBy("year").agg(_total("spend").alias("_all"))
    units = share_units(F.col("spend"), F.col("_all"), 4)
    running = F.sum("_units").over(Window.partitionBy("year").orderBy(F.col("spend").desc(), "Supplier_Name_Normalized")
                                   .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    top = (spend.where(F.col("Supplier_Name_Normalized").isNotNull()).join(years, "year").withColumn("_units", units)
           .where("_units <> 0").withColumn("_running", running)
           .where((F.col("_units") > 0) & (F.col("_running") <= threshold * 10_000)).select(*key))
    this_year = top.withColumns({"_now": F.lit(True), "_before": F.lit(False)})
    next_year = top.withColumns({"year": F.col("year") + 1, "_now": F.lit(False), "_before": F.lit(True)})
    either = this_year.unionByName(next_year).groupBy(*key).agg(F.max("_now").alias("_now"), F.max("_before").alias("_before"))
    change = F.when(~F.col("_before"), "entered").when(F.col("_now"), "stayed").otherwise("left")
    return (either.join(years, "year").join(spend, key, "left").withColumn("spend", F.coalesce("spend", F.lit(0).cast(EXACT)))
            .select(*key, F.col("spend").cast("double").alias("total_spend"), (units / 10_000.0).alias("share"), change.alias("change")))


def savings_opportunities(spend: DataFrame, summary: DataFrame, detail: DataFrame) -> DataFrame:
    """Subcategories a client buys in without ever having run a sourcing project there.

    The savings rate is what awarded, completed projects of all clients achieved in the subcategory;
    it is NULL where there are none.
    """
    bought = (qualified_with_amount(spend).where(F.col("Subcategory") != "").groupBy("Client_ID", "Subcategory")
              .agg(_total(AMOUNT).alias("_spend")).where("_spend > 0"))
    sourced = summary.select(F.col("ClientID").alias("Client_ID"), F.col("Sub_Category").alias("Subcategory")).distinct()
    awards = (detail.distinct().where("Award_status = 1").groupBy(project_id_text(F.col("ProjectID")).alias("ProjectID"))
              .agg(_total("Project_savings_USD").alias("savings")))
    completed = (summary.where("Project_status = 'Completed'")
                 .select("ProjectID", F.col("Sub_Category").alias("Subcategory"), "Addressable_Spend_USD").distinct())
    # Savings belong to a project, however many addressable amounts it is listed with.
    projects = (completed.groupBy("ProjectID", "Subcategory").agg(_total("Addressable_Spend_USD").alias("addressable"))
                .join(awards, "ProjectID"))
    rates = projects.groupBy("Subcategory").agg(F.sum("savings").alias("savings"), F.sum("addressable").alias("addressable"))
    rate = F.when(F.col("addressable") > 0, F.col("savings").cast("double") / F.col("addressable").cast("double"))
    return (bought.join(sourced, ["Client_ID", "Subcategory"], "left_anti").join(rates, "Subcategory", "left")
            .select("Client_ID", "Subcategory", F.col("_spend").cast("double").alias("spend"), rate.alias("savings_rate"))
            .withColumn("potential_savings", F.col("spend") * F.col("savings_rate")))


def bid_rivals(detail: DataFrame, aliases: DataFrame) -> DataFrame:
    """How often each two suppliers bid in the same projects, and which of them won.

    Rows are first reduced to one per project and supplier, so pairs are formed among the bidders
    of a project only. Two canonical names of one spelling are one supplier and no rivals.
    """
    known = clean_aliases(aliases).distinct()
    flags = detail.groupBy("ProjectID", F.col("ORIG_Supplier_Name").alias("raw")).agg(
        F.max(F.col("Participated_status").eqNullSafe(1)).alias("bids"), F.max(F.col("Award_status").eqNullSafe(1)).alias("wins"))
    named = normalize_names(flags, "raw", known, "supplier")
    bidders = (named.where((F.col("supplier") != "") & invalid_name_reason(F.col("supplier")).isNull())
               .groupBy("ProjectID", "supplier").agg(F.max("bids").alias("bids"), F.max("wins").alias("wins")).where("bids"))
    a = bidders.select("ProjectID", F.col("supplier").alias("supplier_a"), F.col("wins").alias("a"))
    b = bidders.select("ProjectID", F.col("supplier").alias("supplier_b"), F.col("wins").alias("b"))
    meetings = a.join(b, "ProjectID").where("supplier_a < supplier_b").groupBy("supplier_a", "supplier_b").agg(
        F.count(F.lit(1)).alias("meetings"), F.count_if(F.expr("a and not b")).alias("a_wins"),
        F.count_if(F.expr("b and not a")).alias("b_wins"), F.count_if(F.expr("a and b")).alias("shared_wins"))
    one = known.select(VARIATION, F.col(CANONICAL).alias("supplier_a"))
    other = known.select(VARIATION, F.col(CANONICAL).alias("supplier_b"))
    return meetings.join(one.join(other, VARIATION).where("supplier_a < supplier_b"), ["supplier_a", "supplier_b"], "left_anti")
