"""Following the market: price trends, supply against demand, current sales, listing histories and comparable sales."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homestat.functions.arith import safe_divide
from homestat.operators.metrics import sale_metrics
from homestat.operators.nearby import EARTH_MEAN_RADIUS_M, QUESTION, with_nearest
from homestat.operators.prepare import coerce_dates, coerce_numeric, residential_filter
from homestat.operators.quantiles import quantiles_of_counts
from homestat.operators.segments import segment_summary
from homestat.plans import stages
from homestat.plans.outliers import raw_to_analysis_dataset
from homestat.schema import DATE_COLUMNS, FEATURE_NUMERIC
from homestat.sources.manifest import DEFAULT_AS_OF, FILE_MONTH

COUNTY_MONTH = ["CountyOrParish", "year_month"]

# Comparable sales closed within this many days before the listing and lie within this distance.
COMPARABLE_DAYS = 180
COMPARABLE_METRES = 2000.0
COMPARABLE_SALES = 10


def segment_price_trend(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Sales volume and exact median close price per county and close month."""
    sales = coerce_numeric(stages.enriched_sold(spark, data_dir, as_of), ["ClosePrice"])
    return segment_summary(sales, COUNTY_MONTH, [("median_close_price", "median", "ClosePrice")])


def market_balance(listings: DataFrame, sales: DataFrame, rates: DataFrame) -> DataFrame:
    """Per county and month: distinct new listings and closed sales, their ratio and the month's rate.

    A pair that only one feed has counts 0 for the other. Null counties and months are
    keys of their own.
    """
    listed = listings.select(*COUNTY_MONTH, F.col("ListingKey").alias("listed"), F.lit(None).cast("string").alias("sold"))
    sold = sales.select(*COUNTY_MONTH, F.lit(None).cast("string").alias("listed"), F.col("ListingKey").alias("sold"))
    counts = listed.unionByName(sold).groupBy(*COUNTY_MONTH).agg(
        F.count_distinct("listed").alias("new_listings"), F.count_distinct("sold").alias("closed_sales")
    )
    # One rate per calendar month: the table does not grow with the feeds.
    return counts.join(F.broadcast(rates), "year_month", "left").select(
        *COUNTY_MONTH, "new_listings", "closed_sales",
        safe_divide("closed_sales", "new_listings").alias("sales_per_new_listing"), "rate_30yr_fixed",
    )


def county_market_balance(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """New listings against closed sales per county and month, beside the mortgage rate."""
    return market_balance(
        stages.enriched_listings(spark, data_dir, as_of),
        stages.enriched_sold(spark, data_dir, as_of),
        stages.monthly_rates(spark, data_dir),
    )


def latest_reports(reports: DataFrame) -> DataFrame:
    """One row per sale, the latest report of it, with the number of ``reports``.

    Rows with the same listing key and purchase contract day report the same sale; a row
    without either is a sale of its own. The latest file month wins, then the latest status
    change, close date and highest price. ``source_file`` is dropped.
    """
    columns = [c for c in reports.columns if c != "source_file"]
    identified = F.col("ListingKey").isNotNull() & F.col("PurchaseContractDate").isNotNull()
    recency = F.struct(
        F.regexp_extract("source_file", FILE_MONTH, 0), "ContractStatusChangeDate", "CloseDate", "ClosePrice"
    )
    # max_by combines before the shuffle, so a sale reported very often stays cheap.
    known = reports.where(identified).groupBy(
        F.col("ListingKey").alias("__key"), F.to_date("PurchaseContractDate").alias("__day")
    ).agg(F.max_by(F.struct(*columns), recency).alias("sale"), F.count(F.lit(1)).alias("reports"))
    alone = reports.where(~identified).select(*columns, F.lit(1).cast("long").alias("reports"))
    return known.select("sale.*", "reports").unionByName(alone)


def current_sales(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One current record per sale, so that repeats and corrections don't count twice."""
    rows = stages.enriched_sold(spark, data_dir, as_of, with_source=True)
    return latest_reports(coerce_numeric(coerce_dates(rows, DATE_COLUMNS), ["ClosePrice"]))


def histories_of(listings: DataFrame, sales: DataFrame) -> DataFrame:
    """One row per listing key: its months on offer, first and last price, price cuts and latest sale.

    ``listings`` has a row for every monthly file that a listing stands in, with ``source_file``
    and prices as numbers; ``sales`` has one row per sale. Rows of one key and month count
    once, with the highest prices. A price cut is a price below the last known one, the
    first being the original price. Rows without a key are left out.
    """
    month = F.regexp_extract("source_file", FILE_MONTH, 0).alias("month")
    monthly = listings.where("ListingKey is not null").groupBy("ListingKey", month).agg(
        F.max("OriginalListPrice").alias("original"), F.max("ListPrice").alias("price")
    )
    # At most one entry per monthly file.
    offered = monthly.groupBy("ListingKey").agg(F.sort_array(F.collect_list(F.struct("month", "original", "price"))).alias("months"))
    original = F.get(F.array_compact("months.original"), F.lit(0))
    offered = offered.withColumn("prices", F.array_compact(F.concat(F.array(original), F.col("months.price"))))
    is_cut = lambda price, i: (i > 0) & (price < F.get("prices", i - 1))
    offered = offered.select(
        "ListingKey", F.element_at("months.month", 1).alias("first_month"), F.element_at("months.month", -1).alias("last_month"),
        original.alias("original_price"), F.get(F.reverse(F.array_compact("months.price")), F.lit(0)).alias("last_price"),
        F.size(F.filter("prices", is_cut)).cast("long").alias("price_cuts"),
    )
    sold = sales.where("ListingKey is not null").groupBy("ListingKey").agg(
        F.count(F.lit(1)).alias("sales"), F.max(F.struct("CloseDate", "ClosePrice")).alias("latest")
    )
    return offered.join(sold, "ListingKey", "full").select(
        *offered.columns, F.coalesce("sales", F.lit(0)).cast("long").alias("sales"),
        F.col("latest.CloseDate").alias("close_date"), F.col("latest.ClosePrice").alias("close_price"),
    )


def listing_histories(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Every home on offer through both feeds, from first asking price over price cuts to its sale."""
    listings = residential_filter(stages.listing_scan(spark, data_dir, as_of, "enrich"))
    sales = residential_filter(stages.sold_scan(spark, data_dir, as_of, "enrich"))
    sales = coerce_numeric(coerce_dates(sales.select("source_file", "ListingKey", *DATE_COLUMNS, "ClosePrice"), DATE_COLUMNS), ["ClosePrice"])
    return histories_of(coerce_numeric(listings, ["OriginalListPrice", "ListPrice"]), latest_reports(sales))


def _on_map() -> Column:
    return stages.valid_geo() & F.col("Latitude").between(-90, 90) & F.col("Longitude").between(-180, 180)


def _cube(reach: float) -> list[Column]:
    """Cubes in space, two search radii wide, that lie within ``reach`` metres of a point on the globe.

    Space has no poles and no date line, and a straight line is never longer than the way
    over the ground, so the cubes within the search radius hold every sale in range.
    """
    lat, lon = F.radians("Latitude"), F.radians("Longitude")
    axes = {"__x": F.cos(lat) * F.cos(lon), "__y": F.cos(lat) * F.sin(lon), "__z": F.sin(lat)}
    size = 2 * COMPARABLE_METRES
    return [
        F.sequence(F.floor((at * EARTH_MEAN_RADIUS_M - reach) / size), F.floor((at * EARTH_MEAN_RADIUS_M + reach) / size)).alias(name)
        for name, at in axes.items()
    ]


def _in_cubes(points: DataFrame, reach: float) -> DataFrame:
    located = points.select("*", *_cube(reach))
    for axis in ("__x", "__y", "__z"):
        located = located.withColumn(axis, F.explode(axis))
    return located


def _metres(lat1: str, lon1: str, lat2: str, lon2: str) -> Column:
    """Great-circle distance by the haversine formula."""
    a, b = F.radians(lat1), F.radians(lat2)
    half = F.pow(F.sin((b - a) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin((F.radians(lon2) - F.radians(lon1)) / 2), 2)
    return 2 * EARTH_MEAN_RADIUS_M * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def _whole(rows: DataFrame, wanted: Column, *columns: Column) -> DataFrame:
    """The columns of the wanted rows that have a value in each.

    The condition stands inside the generator: as a filter it would parse the extract's text
    again for every mention of a column.
    """
    for column in columns:
        wanted = wanted & column.isNotNull()
    return rows.select(F.inline(F.when(wanted, F.array(F.struct(*columns)))))


def with_comparables(listings: DataFrame, sales: DataFrame) -> DataFrame:
    """Each listing with the number and median price per square foot of its comparable sales.

    Comparable are the ten nearest sales of the same subtype within 2 km that closed 1 to 180
    days before the listing; ties go to the later, then the dearer sale. Listings without a
    subtype, a date or a valid point have none.

    Listings that ask the same question are answered once, and equal sales are compared once.
    """
    placed = [F.col("PropertySubType").alias("kind"), F.col("Latitude").alias("lat"), F.col("Longitude").alias("lon")]
    asked = listings.withColumn("__listed", F.unix_date(F.to_date("ListingContractDate")))
    questions = _whole(asked, _on_map(), *placed, F.col("__listed").alias("day")).distinct()
    sold = _whole(
        sales, _on_map() & (F.col("price_per_sqft") > 0), *placed, F.col("CloseDate").alias("closed"), F.col("price_per_sqft").alias("price")
    )
    sold = sold.groupBy(*sold.columns).agg(F.count(F.lit(1)).alias("n"))

    answers = with_nearest(questions, sold, COMPARABLE_METRES, COMPARABLE_DAYS, COMPARABLE_SALES)
    prices, n = F.sort_array("prices"), F.size("prices")
    middle = [F.get(prices, F.floor(at).cast("int")) for at in ((n - 1) / 2, n / 2)]
    answers = answers.select(
        *[F.col(new).alias(old) for new, old in zip(QUESTION, ["PropertySubType", "Latitude", "Longitude", "__listed"])],
        n.cast("long").alias("comparables"), (0.5 * middle[0] + 0.5 * middle[1]).alias("comparable_price_per_sqft"),
    )
    question = answers.columns[:4]
    return asked.join(answers, question, "left").drop("__listed").fillna(0, ["comparables"])


def comparable_sales(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Every residential listing's asking price against the nearest recent sales of its kind."""
    place = ["Latitude", "Longitude"]
    listings = coerce_numeric(stages.enriched_listings(spark, data_dir, as_of), ["ListPrice", "LivingArea", *place])
    sales = coerce_numeric(coerce_dates(stages.enriched_sold(spark, data_dir, as_of), DATE_COLUMNS), FEATURE_NUMERIC)
    asking = listings.withColumn("asking_price_per_sqft", safe_divide("ListPrice", "LivingArea"))
    asking = asking.select("ListingKey", "ListingContractDate", "PropertySubType", *place, "asking_price_per_sqft")
    return with_comparables(asking, sale_metrics(sales)).select(
        "ListingKey", "ListingContractDate", "asking_price_per_sqft", "comparables", "comparable_price_per_sqft",
        (F.col("asking_price_per_sqft") / F.col("comparable_price_per_sqft")).alias("asking_ratio"),
    )


def gaps_of(sales: DataFrame) -> DataFrame:
    """Per two districts: pairs of similar sales close to each other, and the median ratio of their prices.

    A pair is two sales in different districts, of one subtype, within 2 km and 180 days. The ratio
    is that of the price per square foot in ``district_a``, the first by name, to that in
    ``district_b``. Sales without a district, subtype, date or positive price are left out.

    Equal sales are compared once and counted as often as they stand there. Only places where a
    second district is in reach are compared at all, so the work follows the borders.

    Three steps read the equal sales. With a checkpoint folder, these are kept there, so that the sales and their
    districts are computed once.
    """
    alike = ["UnifiedSchoolDistrict", "PropertySubType", "Latitude", "Longitude", "price_per_sqft"]
    day = F.unix_date(F.to_date("CloseDate")).alias("day")
    rows = sales.where(F.col("price_per_sqft") > 0).select(*alike, day).dropna()
    rows = rows.groupBy(*alike, "day").agg(F.count(F.lit(1)).alias("n"))
    if sales.sparkSession.sparkContext.getCheckpointDir():
        rows = rows.checkpoint()

    meeting = ["PropertySubType", "__x", "__y", "__z", "period"]
    home = _in_cubes(rows, 0.0).withColumn("period", F.floor(F.col("day") / COMPARABLE_DAYS))
    periods = F.sequence(*[F.floor((F.col("day") + reach) / COMPARABLE_DAYS) for reach in (-COMPARABLE_DAYS, COMPARABLE_DAYS)])
    around = _in_cubes(rows, COMPARABLE_METRES).withColumn("period", F.explode(periods))
    border = around.groupBy(*meeting).agg(
        F.min("UnifiedSchoolDistrict").alias("least"), F.max("UnifiedSchoolDistrict").alias("most")
    ).where("least < most").select(*meeting)
    home = home.join(border, meeting, "left_semi").select(*meeting, *[F.col(c).alias(f"{c}_b") for c in (*alike, "day", "n") if c not in meeting])

    pairs = around.join(home, meeting).where(
        (F.col("UnifiedSchoolDistrict") < F.col("UnifiedSchoolDistrict_b"))
        & (F.abs(F.col("day") - F.col("day_b")) <= COMPARABLE_DAYS)
        & (_metres("Latitude", "Longitude", "Latitude_b", "Longitude_b") <= COMPARABLE_METRES)
    )
    districts = F.struct(F.col("UnifiedSchoolDistrict").alias("district_a"), F.col("UnifiedSchoolDistrict_b").alias("district_b"))
    ratios = pairs.groupBy(
        districts.alias("__g"), F.lit("ratio").alias("__m"), (F.col("price_per_sqft") / F.col("price_per_sqft_b")).alias("__v")
    ).agg(F.sum(F.col("n") * F.col("n_b")).alias("__c"))
    medians = quantiles_of_counts(ratios, [0.5]).select("__g", F.col("__q").alias("median_price_ratio"))
    counted = ratios.groupBy("__g").agg(F.sum("__c").alias("neighbour_pairs"))
    return counted.join(medians, "__g").select("__g.*", "neighbour_pairs", "median_price_ratio")


def district_price_gaps(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """What a school district is worth: similar homes sold on either side of a district border."""
    return gaps_of(raw_to_analysis_dataset(spark, data_dir, as_of))
