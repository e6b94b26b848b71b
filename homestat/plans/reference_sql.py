"""DuckDB reference SQL for the named queries, used as an independent test.

Each constant is a complete query over the input tables registered as views
under their own names (``extract_files``, ``sold_records``, ``listing_records``,
``rate_observations``, ``district_areas``). They are written from the queries'
definitions, not from the Spark plans, with brute-force methods where that is
clearer (the point-in-polygon test checks every edge of every candidate part).
"""

from __future__ import annotations

from homestat.schema import (
    CLEAN_NUMERIC,
    DATE_COLUMNS,
    FEATURE_NUMERIC,
    FILL_UNKNOWN_COLUMNS,
    LISTING_COLUMNS,
    METADATA_COLUMNS,
    MISSING_TOKENS,
    SOLD_COLUMNS,
)

AS_OF = "2026-06-15"
WS = r"[\pZ\t\n\x0B\f\r\x85]"
NUM = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
TS = r"[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?"
TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
SOLD_OUT = [c for c in SOLD_COLUMNS if c not in ("lonfilled", "latfilled")]


def strip(e: str) -> str:
    return f"regexp_replace({e}, '^{WS}+|{WS}+$', '', 'g')"


def num(e: str) -> str:
    s = strip(e)
    return f"(CASE WHEN regexp_full_match({s}, '{NUM}') THEN TRY_CAST({s} AS DOUBLE) END)"


def ts(e: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({e}, '{TS}') AND TRY_CAST(substr({e}, 1, 4) AS INTEGER) BETWEEN 1677 AND 2262 "
        f"THEN TRY_CAST(replace({e}, 'T', ' ') AS TIMESTAMP) END)"
    )


def month_of(e: str) -> str:
    return f"strftime({e}, '%Y-%m')"


def residential(e: str = "PropertyType") -> str:
    return f"coalesce({strip(e)} = 'Residential', false)"


def days(a: str, b: str) -> str:
    return f"CAST(floor((epoch_us({b}) - epoch_us({a})) / 86400000000.0) AS BIGINT)"


def window_ctes(rule: str) -> str:
    """CTEs ``win(month)`` and ``chosen(feed, month, file_name, status)`` for one rule."""
    end = {"combine": "L", "profile": "least(L, S)", "enrich": "least(L, S, T)"}[rule]
    return f"""
tok AS (
  SELECT max(CASE WHEN regexp_full_match(s, '[0-9]{{6}}') THEN s END) AS S,
         max(CASE WHEN regexp_full_match(l, '[0-9]{{6}}') THEN l END) AS T
  FROM (SELECT regexp_replace(regexp_extract(file_name, '^CRMLSSold(.*)\\.csv$', 1), '_filled$', '') AS s,
               regexp_extract(file_name, '^CRMLSListing(.*)\\.csv$', 1) AS l FROM extract_files)
),
ends AS (SELECT {end} AS e FROM (SELECT strftime(date_trunc('month', DATE '{AS_OF}') - INTERVAL 1 MONTH, '%Y%m') AS L, S, T FROM tok)),
win AS (
  SELECT strftime(m, '%Y%m') AS month
  FROM ends, unnest(generate_series(DATE '2024-01-01', CAST(strptime(e || '01', '%Y%m%d') AS DATE), INTERVAL 1 MONTH)) AS g(m)
),
chosen AS (
  SELECT 'sold' AS feed, month,
         CASE WHEN f.file_name IS NOT NULL THEN f.file_name WHEN p.file_name IS NOT NULL THEN p.file_name END AS file_name,
         CASE WHEN f.file_name IS NOT NULL THEN 'filled' WHEN p.file_name IS NOT NULL THEN 'plain' ELSE 'missing' END AS status
  FROM win LEFT JOIN extract_files f ON f.file_name = 'CRMLSSold' || month || '_filled.csv'
           LEFT JOIN extract_files p ON p.file_name = 'CRMLSSold' || month || '.csv'
  UNION ALL
  SELECT 'listing', month, p.file_name, CASE WHEN p.file_name IS NOT NULL THEN 'plain' ELSE 'missing' END
  FROM win LEFT JOIN extract_files p ON p.file_name = 'CRMLSListing' || month || '.csv'
)"""


def scan_cte(name: str, table: str, feed: str, columns: list[str]) -> str:
    cols = ",\n  ".join(f"CASE WHEN {c} IN ({TOKENS}) THEN NULL ELSE {c} END AS {c}" for c in columns)
    return f"""
{name} AS (
  SELECT source_file,
  {cols}
  FROM {table} WHERE source_file IN (SELECT file_name FROM chosen WHERE feed = '{feed}' AND file_name IS NOT NULL)
)"""


RATES_CTE = f"""
rates AS (
  SELECT CASE WHEN regexp_full_match(observation_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(observation_date AS DATE) END AS date,
         {num('mortgage30')} AS rate_30yr_fixed
  FROM rate_observations
),
monthly AS (SELECT {month_of('date')} AS year_month, avg(rate_30yr_fixed) AS rate_30yr_fixed FROM rates WHERE date IS NOT NULL GROUP BY 1)"""


def _sold_enriched_select() -> str:
    cols = ", ".join(("CAST(" + ts("s.CloseDate") + " AS TIMESTAMP) AS CloseDate") if c == "CloseDate" else f"s.{c}" for c in SOLD_OUT)
    return cols


ENRICHED_SOLD_CTES = (
    "WITH "
    + window_ctes("enrich").strip()
    + ","
    + scan_cte("scan", "sold_records", "sold", SOLD_COLUMNS)
    + ","
    + RATES_CTE
    + f""",
res AS (SELECT {_sold_enriched_select()} FROM scan s WHERE {residential('s.PropertyType')}),
enriched AS (SELECT res.*, {month_of('res.CloseDate')} AS year_month, m.rate_30yr_fixed FROM res LEFT JOIN monthly m ON m.year_month = {month_of('res.CloseDate')})"""
)

ENRICH_SOLD_WITH_RATES = ENRICHED_SOLD_CTES + "\nSELECT * FROM enriched"

ENRICH_LISTINGS_WITH_RATES = (
    "WITH "
    + window_ctes("enrich").strip()
    + ","
    + scan_cte("scan", "listing_records", "listing", LISTING_COLUMNS)
    + ","
    + RATES_CTE
    + ",\nres AS (SELECT "
    + ", ".join(("CAST(" + ts("s.ListingContractDate") + " AS TIMESTAMP) AS ListingContractDate") if c == "ListingContractDate" else f"s.{c}" for c in LISTING_COLUMNS)
    + f" FROM scan s WHERE {residential('s.PropertyType')})\n"
    + f"SELECT res.*, {month_of('res.ListingContractDate')} AS year_month, m.rate_30yr_fixed FROM res LEFT JOIN monthly m ON m.year_month = {month_of('res.ListingContractDate')}"
)


def combine_sql(rule: str, table: str, feed: str, columns: list[str], out: list[str], keep_residential: bool = True) -> str:
    where = f" WHERE {residential('PropertyType')}" if keep_residential else ""
    return "WITH " + window_ctes(rule).strip() + "," + scan_cte("scan", table, feed, columns) + f"\nSELECT {', '.join(out)} FROM scan{where}"


MONTH_WINDOW = "WITH " + ",".join(
    window_ctes(r).strip().replace("tok AS", f"tok_{r} AS").replace("FROM tok)", f"FROM tok_{r})")
    .replace("ends AS", f"ends_{r} AS").replace("FROM ends,", f"FROM ends_{r},")
    .replace("win AS", f"win_{r} AS").split(",\nchosen AS")[0]
    for r in ("combine", "profile", "enrich")
) + "\n" + "\nUNION ALL ".join(f"SELECT '{r}' AS rule, month FROM win_{r}" for r in ("combine", "profile", "enrich"))

FILE_MANIFEST = "WITH " + window_ctes("combine").strip() + "\nSELECT feed, month, file_name, status FROM chosen"
MONTHLY_SCAN_SOLD = combine_sql("combine", "sold_records", "sold", SOLD_COLUMNS, ["*"], keep_residential=False)
MONTHLY_SCAN_LISTINGS = combine_sql("combine", "listing_records", "listing", LISTING_COLUMNS, ["*"], keep_residential=False)
RESIDENTIAL_FILTER = combine_sql("combine", "sold_records", "sold", SOLD_COLUMNS, ["*"])
COMBINE_SOLD_RESIDENTIAL = combine_sql("combine", "sold_records", "sold", SOLD_COLUMNS, SOLD_OUT)
COMBINE_LISTINGS_RESIDENTIAL = combine_sql("combine", "listing_records", "listing", LISTING_COLUMNS, LISTING_COLUMNS)
PROFILE_SOLD = combine_sql("profile", "sold_records", "sold", SOLD_COLUMNS, SOLD_OUT)

ROW_AUDIT = (
    "WITH " + window_ctes("combine").strip() + "," + scan_cte("ss", "sold_records", "sold", SOLD_COLUMNS) + ","
    + scan_cte("ls", "listing_records", "listing", LISTING_COLUMNS)
    + f"""
SELECT 'sold' AS feed, source_file AS file_name, count(*)::BIGINT AS rows, count_if({residential()})::BIGINT AS residential_rows FROM ss GROUP BY 2
UNION ALL
SELECT 'listing', source_file, count(*)::BIGINT, count_if({residential()})::BIGINT FROM ls GROUP BY 2"""
)

RATE_SERIES_SCAN = "WITH " + RATES_CTE.strip().split(",\nmonthly AS")[0] + "\nSELECT date, rate_30yr_fixed FROM rates"
MONTHLY_RATE_MEAN = "WITH " + RATES_CTE.strip() + "\nSELECT year_month, rate_30yr_fixed FROM monthly"

RATE_JOIN_COVERAGE = f"""
WITH s AS ({ENRICH_SOLD_WITH_RATES}), l AS ({ENRICH_LISTINGS_WITH_RATES}),
c AS (SELECT 'sold' AS "table", count_if(rate_30yr_fixed IS NULL)::BIGINT AS null_rate_rows FROM s
      UNION ALL SELECT 'listings', count_if(rate_30yr_fixed IS NULL)::BIGINT FROM l)
SELECT "table", null_rate_rows, bool_and(null_rate_rows = 0) OVER () AS passed FROM c"""

SOLD_RATE_PREVIEW = ENRICHED_SOLD_CTES + """
SELECT CloseDate, year_month, ClosePrice, rate_30yr_fixed FROM enriched
ORDER BY ListingKey NULLS LAST, CloseDate NULLS LAST, ClosePrice NULLS LAST LIMIT 5"""
LISTING_RATE_PREVIEW = f"""
WITH l AS ({ENRICH_LISTINGS_WITH_RATES})
SELECT ListingContractDate, year_month, ListPrice, rate_30yr_fixed FROM l
ORDER BY ListingKey NULLS LAST, ListingContractDate NULLS LAST, ListPrice NULLS LAST LIMIT 5"""

_NUM11 = [c for c in CLEAN_NUMERIC if c != "rate_30yr_fixed"]
COERCE_NUMERIC = ENRICHED_SOLD_CTES + "\nSELECT ListingKey, " + ", ".join(f"{num(c)} AS {c}" for c in _NUM11) + " FROM enriched"
COERCE_DATES = ENRICHED_SOLD_CTES + "\nSELECT ListingKey, " + ", ".join(
    ("CloseDate" if c == "CloseDate" else f"{ts(c)} AS {c}") for c in DATE_COLUMNS
) + " FROM enriched"
DROP_METADATA_COLUMNS = ENRICHED_SOLD_CTES + "\nSELECT " + ", ".join(
    c for c in SOLD_OUT + ["year_month", "rate_30yr_fixed"] if c not in METADATA_COLUMNS
) + " FROM enriched"
FILL_UNKNOWN = ENRICHED_SOLD_CTES + "\nSELECT " + ", ".join(
    (f"coalesce({c}, 'Unknown') AS {c}" if c in FILL_UNKNOWN_COLUMNS else c) for c in SOLD_OUT + ["year_month", "rate_30yr_fixed"]
) + " FROM enriched"

TYPED_CTE = ",\ntyped AS (SELECT " + ", ".join(
    (f"{ts(c)} AS {c}" if c in DATE_COLUMNS and c != "CloseDate" else f"{num(c)} AS {c}" if c in _NUM11 else c)
    for c in SOLD_OUT + ["year_month", "rate_30yr_fixed"]
) + " FROM enriched)"

FLAGS = f"""
coalesce(ListingContractDate > CloseDate, false) AS listing_after_close_flag,
coalesce(PurchaseContractDate > CloseDate, false) AS purchase_after_close_flag,
coalesce(PurchaseContractDate < ListingContractDate, false) AS negative_timeline_flag,
(Latitude IS NULL OR Longitude IS NULL) AS missing_coordinate_flag,
(coalesce(Latitude = 0, false) OR coalesce(Longitude = 0, false)) AS zero_coordinate_flag,
coalesce(Longitude > 0, false) AS positive_longitude_flag,
(coalesce(Latitude < 32, false) OR coalesce(Latitude > 42.5, false) OR coalesce(Longitude < -125, false) OR coalesce(Longitude > -114, false)) AS implausible_coordinate_flag,
(coalesce(ClosePrice <= 0, false) OR coalesce(LivingArea <= 0, false) OR coalesce(DaysOnMarket < 0, false) OR coalesce(BedroomsTotal < 0, false) OR coalesce(BathroomsTotalInteger < 0, false)) AS invalid_numeric_flag"""

FLAGGED_CTE = TYPED_CTE + ",\nflagged AS (SELECT " + ", ".join(
    (f"coalesce({c}, 'Unknown') AS {c}" if c in FILL_UNKNOWN_COLUMNS else c)
    for c in SOLD_OUT + ["year_month", "rate_30yr_fixed"] if c not in METADATA_COLUMNS
) + "," + FLAGS + " FROM typed)"

TIMELINE_FLAGS = ENRICHED_SOLD_CTES + TYPED_CTE + """
SELECT ListingKey, ListingContractDate, PurchaseContractDate, CloseDate,
 coalesce(ListingContractDate > CloseDate, false) AS listing_after_close_flag,
 coalesce(PurchaseContractDate > CloseDate, false) AS purchase_after_close_flag,
 coalesce(PurchaseContractDate < ListingContractDate, false) AS negative_timeline_flag FROM typed"""
COORDINATE_FLAGS = ENRICHED_SOLD_CTES + FLAGGED_CTE + """
SELECT ListingKey, Latitude, Longitude, missing_coordinate_flag, zero_coordinate_flag, positive_longitude_flag, implausible_coordinate_flag FROM flagged"""
INVALID_NUMERIC_FLAGS = ENRICHED_SOLD_CTES + FLAGGED_CTE + """
SELECT ListingKey, ClosePrice, LivingArea, DaysOnMarket, BedroomsTotal, BathroomsTotalInteger, invalid_numeric_flag FROM flagged"""
_FLAG_NAMES = [
    "listing_after_close_flag", "purchase_after_close_flag", "negative_timeline_flag", "missing_coordinate_flag",
    "zero_coordinate_flag", "positive_longitude_flag", "implausible_coordinate_flag", "invalid_numeric_flag",
]
FLAG_COUNTS = ENRICHED_SOLD_CTES + FLAGGED_CTE + "\n" + "\nUNION ALL ".join(
    f"SELECT '{f if f != 'invalid_numeric_flag' else 'invalid_numeric_flag_removed'}' AS \"check\", count_if({f})::BIGINT AS record_count FROM flagged"
    for f in _FLAG_NAMES
)
CLEAN_SOLD = ENRICHED_SOLD_CTES + FLAGGED_CTE + "\nSELECT * FROM flagged WHERE NOT invalid_numeric_flag"
CLEANED_MISSING_PROFILE = ENRICHED_SOLD_CTES + FLAGGED_CTE + ",\nc AS (SELECT * FROM flagged WHERE NOT invalid_numeric_flag)\n" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count_if({c} IS NULL)::BIGINT AS missing_count_after_cleaning, count_if({c} IS NULL) * 100.0 / count(*) AS missing_percent_after_cleaning FROM c"
    for c in [x for x in SOLD_OUT + ["year_month", "rate_30yr_fixed"] if x not in METADATA_COLUMNS] + _FLAG_NAMES
)

FEATURE_CTE = ",\nfeat0 AS (SELECT " + ", ".join(
    (f"{ts(c)} AS {c}" if c in DATE_COLUMNS and c != "CloseDate" else f"{num(c)} AS {c}" if c in FEATURE_NUMERIC else c)
    for c in SOLD_OUT + ["year_month", "rate_30yr_fixed"]
) + " FROM enriched),\nfeat1 AS (SELECT *, " + f"""
 CASE WHEN ListPrice > 0 THEN ClosePrice / ListPrice END AS price_ratio,
 CASE WHEN OriginalListPrice > 0 THEN ClosePrice / OriginalListPrice END AS close_to_original_list_ratio,
 CASE WHEN LivingArea > 0 THEN ClosePrice / LivingArea END AS price_per_sqft,
 DaysOnMarket AS days_on_market,
 {month_of('CloseDate')} AS YrMo,
 {days('ListingContractDate', 'PurchaseContractDate')} AS listing_to_contract_days,
 {days('PurchaseContractDate', 'CloseDate')} AS contract_to_close_days,
 row_number() OVER () AS __rid,
 CASE WHEN Latitude IS NOT NULL AND Longitude IS NOT NULL AND Latitude <> 0 AND Longitude <> 0 AND Longitude < 0
      THEN 6378137.0 * radians(Longitude) END AS __x,
 CASE WHEN Latitude IS NOT NULL AND Longitude IS NOT NULL AND Latitude <> 0 AND Longitude <> 0 AND Longitude < 0
      THEN 6378137.0 * ln(tan(pi() / 4 + radians(Latitude) / 2)) END AS __y
 FROM feat0),
layer AS (
  SELECT feature_pos, DistrictName,
    CASE WHEN json_extract_string(geometry, '$.type') = 'Polygon'
         THEN [json_transform(json_extract(geometry, '$.coordinates'), '[[["DOUBLE"]]]')]
         ELSE json_transform(json_extract(geometry, '$.coordinates'), '[[[["DOUBLE"]]]]') END AS polys
  FROM district_areas WHERE DistrictType = 'Unified'
),
parts AS (SELECT feature_pos, DistrictName, generate_subscripts(polys, 1) AS part, unnest(polys) AS rings FROM layer),
rings AS (SELECT feature_pos, DistrictName, part, unnest(rings) AS ring FROM parts),
edges AS (
  SELECT feature_pos, DistrictName, part, ring[i][1] AS x1, ring[i][2] AS y1, ring[i + 1][1] AS x2, ring[i + 1][2] AS y2
  FROM (SELECT *, unnest(range(1, len(ring))) AS i FROM rings)
),
boxes AS (SELECT feature_pos, DistrictName, part, min(x1) AS xmin, max(x1) AS xmax, min(y1) AS ymin, max(y1) AS ymax FROM edges GROUP BY ALL),
cand AS (
  SELECT f.__rid, f.__x, f.__y, b.feature_pos, b.DistrictName, b.part FROM feat1 f JOIN boxes b
  ON f.__x > b.xmin AND f.__x < b.xmax AND f.__y > b.ymin AND f.__y < b.ymax
),
tests AS (
  SELECT c.__rid, c.feature_pos, c.DistrictName, c.part,
    bool_or((e.x2 - e.x1) * (c.__y - e.y1) - (e.y2 - e.y1) * (c.__x - e.x1) = 0
            AND c.__x BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)
            AND c.__y BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2)) AS on_edge,
    sum(CASE WHEN (e.y1 > c.__y) <> (e.y2 > c.__y)
              AND c.__x < e.x1 + (c.__y - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1) THEN 1 ELSE 0 END) AS crossings
  FROM cand c JOIN edges e ON e.feature_pos = c.feature_pos AND e.part = c.part
  GROUP BY ALL
),
inside AS (SELECT DISTINCT __rid, feature_pos, DistrictName FROM tests WHERE NOT on_edge AND crossings % 2 = 1),
first_hit AS (SELECT __rid, arg_min(DistrictName, feature_pos) AS UnifiedSchoolDistrict FROM inside GROUP BY __rid),
features AS (SELECT feat1.* EXCLUDE (__rid, __x, __y), h.UnifiedSchoolDistrict FROM feat1 LEFT JOIN first_hit h USING (__rid)),
ready AS (SELECT * FROM features WHERE price_ratio IS NOT NULL AND close_to_original_list_ratio IS NOT NULL AND price_per_sqft IS NOT NULL
           AND days_on_market >= 0 AND listing_to_contract_days >= 0 AND contract_to_close_days >= 0)"""

FEATURES_CTES = ENRICHED_SOLD_CTES + FEATURE_CTE
BUILD_FEATURES = FEATURES_CTES + "\nSELECT * FROM features"
SUMMARY_READY_FILTER = FEATURES_CTES + "\nSELECT * FROM ready"
METRIC_READY_FILTER = FEATURES_CTES + "\nSELECT * FROM features WHERE ClosePrice > 0 AND ListPrice > 0 AND OriginalListPrice > 0 AND LivingArea > 0 AND DaysOnMarket >= 0"
SALE_METRICS = FEATURES_CTES + "\nSELECT ListingKey, price_ratio, close_to_original_list_ratio, price_per_sqft, days_on_market, YrMo, listing_to_contract_days, contract_to_close_days FROM feat1"
ASSIGN_UNIFIED_DISTRICT = FEATURES_CTES + "\nSELECT ListingKey, Latitude, Longitude, UnifiedSchoolDistrict FROM features"
DISTRICT_POINT_MATCHES = FEATURES_CTES + """
SELECT f.ListingKey, f.Longitude, f.Latitude, i.feature_pos, i.DistrictName
FROM feat1 f LEFT JOIN inside i USING (__rid) WHERE f.__x IS NOT NULL"""
VALID_GEO_POINTS = FEATURES_CTES + "\nSELECT ListingKey, Latitude, Longitude, __x IS NOT NULL AS valid_geo FROM feat1"
PROJECT_SALE_POINTS = FEATURES_CTES + "\nSELECT ListingKey, Longitude, Latitude, __x AS x, __y AS y FROM feat1 WHERE __x IS NOT NULL"
SPATIAL_MATCH_STATS = FEATURES_CTES + """
SELECT (SELECT count(*) FROM district_areas WHERE DistrictType = 'Unified')::BIGINT AS unified_districts_loaded,
  (SELECT count(*) FROM feat1 WHERE __x IS NOT NULL)::BIGINT AS valid_coordinate_rows,
  (SELECT count(*) FROM features WHERE UnifiedSchoolDistrict IS NOT NULL)::BIGINT AS matched_rows,
  (SELECT count(*) FROM features WHERE UnifiedSchoolDistrict IS NULL)::BIGINT AS unmatched_rows"""
METRIC_NULL_COUNTS = FEATURES_CTES + "\n" + "\nUNION ALL ".join(
    f"SELECT '{m}' AS metric, count_if({m} IS NULL)::BIGINT AS missing_count FROM features"
    for m in ["price_ratio", "close_to_original_list_ratio", "price_per_sqft", "listing_to_contract_days", "contract_to_close_days"]
)

_FULL = """count(ListingKey)::BIGINT AS transactions, median(ClosePrice) AS median_close_price, avg(ClosePrice) AS average_close_price,
 median(price_ratio) AS median_price_ratio, median(close_to_original_list_ratio) AS median_close_to_original_list_ratio,
 median(price_per_sqft) AS median_ppsf, median(days_on_market) AS median_days_on_market,
 median(listing_to_contract_days)::DOUBLE AS median_listing_to_contract_days, median(contract_to_close_days)::DOUBLE AS median_contract_to_close_days"""


def _segment(keys: str, source: str = "ready", measures: str = _FULL, where: str = "") -> str:
    return FEATURES_CTES + f"\nSELECT {keys}, {measures} FROM {source} {where} GROUP BY {keys} ORDER BY transactions DESC"


COUNTY_SEGMENT_SUMMARY = _segment("CountyOrParish")
PROPERTY_SEGMENT_SUMMARY = _segment("PropertyType, PropertySubType")
AREA_SEGMENT_SUMMARY = _segment("CountyOrParish, MLSAreaMajor")
LIST_OFFICE_SUMMARY = _segment("ListOfficeName")
BUYER_OFFICE_SUMMARY = _segment("BuyerOfficeName")
OFFICE_PAIR_SUMMARY = _segment("ListOfficeName, BuyerOfficeName")
DISTRICT_SEGMENT_SUMMARY = _segment("UnifiedSchoolDistrict")
COUNTY_SUMMARY_TOP10 = FEATURES_CTES + f"\nSELECT CountyOrParish, {_FULL} FROM ready GROUP BY 1 ORDER BY transactions DESC, CountyOrParish ASC NULLS LAST LIMIT 10"
APPROX_COUNTY_MEDIANS = FEATURES_CTES + "\nSELECT CountyOrParish, count(ListingKey)::BIGINT AS transactions, median(ClosePrice) AS approx_median_close_price, median(price_per_sqft) AS approx_median_ppsf FROM ready GROUP BY 1"

METRIC_SAMPLE = FEATURES_CTES + """
SELECT ListingKey, PropertyType, PropertySubType, CountyOrParish, CloseDate, PurchaseContractDate, ListingContractDate,
 ClosePrice, ListPrice, OriginalListPrice, LivingArea, price_ratio, close_to_original_list_ratio, price_per_sqft, days_on_market,
 YrMo, listing_to_contract_days, contract_to_close_days, UnifiedSchoolDistrict
FROM ready ORDER BY ListingKey ASC NULLS LAST, CloseDate ASC NULLS LAST, ClosePrice ASC NULLS LAST LIMIT 10"""

_STRICT = "features WHERE ClosePrice > 0 AND ListPrice > 0 AND OriginalListPrice > 0 AND LivingArea > 0 AND DaysOnMarket >= 0"
STRICT_COUNTY_SUMMARY = FEATURES_CTES + f""",
strict AS (SELECT * FROM {_STRICT})
SELECT CountyOrParish, count(ListingKey)::BIGINT AS transactions, median(ClosePrice) AS median_close_price, avg(ClosePrice) AS average_close_price,
 median(price_per_sqft) AS median_ppsf, median(days_on_market) AS median_days_on_market, median(price_ratio) AS median_price_ratio
FROM strict WHERE CountyOrParish IS NOT NULL GROUP BY 1 ORDER BY transactions DESC"""


def _strict(keys: str, measures: str) -> str:
    return FEATURES_CTES + f""",
strict AS (SELECT * FROM {_STRICT})
SELECT {keys}, count(ListingKey)::BIGINT AS transactions, {measures} FROM strict GROUP BY {keys} ORDER BY transactions DESC"""


_PPSF3 = "median(ClosePrice) AS median_close_price, median(price_per_sqft) AS median_ppsf, median(days_on_market) AS median_days_on_market"
STRICT_PROPERTY_SUMMARY = _strict("PropertyType, PropertySubType", _PPSF3)
STRICT_AREA_SUMMARY = _strict("CountyOrParish, MLSAreaMajor", _PPSF3)
STRICT_OFFICE_PAIR_SUMMARY = _strict(
    "ListOfficeName, BuyerOfficeName",
    "median(ClosePrice) AS median_close_price, median(price_ratio) AS median_price_ratio, median(days_on_market) AS median_days_on_market",
)

_IQR = """,
q AS (SELECT {f} AS v FROM features),
b AS (SELECT quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3 FROM q)"""

_FLAGGED_OUT = FEATURES_CTES + """,
bnd AS (
  SELECT quantile_cont(ClosePrice, 0.25) AS c1, quantile_cont(ClosePrice, 0.75) AS c3,
         quantile_cont(LivingArea, 0.25) AS a1, quantile_cont(LivingArea, 0.75) AS a3,
         quantile_cont(DaysOnMarket, 0.25) AS d1, quantile_cont(DaysOnMarket, 0.75) AS d3 FROM features
),
fl AS (
  SELECT f.* REPLACE (""" + num("f.BedroomsTotal") + " AS BedroomsTotal, " + num("f.BathroomsTotalInteger") + """ AS BathroomsTotalInteger),
    (coalesce(f.ClosePrice <= 0, false) OR coalesce(f.LivingArea <= 0, false) OR coalesce(f.DaysOnMarket < 0, false)
      OR coalesce(""" + num("f.BedroomsTotal") + " < 0, false) OR coalesce(" + num("f.BathroomsTotalInteger") + """ < 0, false)) AS invalid_business_rule_flag,
    coalesce(f.ClosePrice < c1 - 1.5 * (c3 - c1) OR f.ClosePrice > c3 + 1.5 * (c3 - c1), false) AS ClosePrice_iqr_outlier_flag,
    coalesce(f.LivingArea < a1 - 1.5 * (a3 - a1) OR f.LivingArea > a3 + 1.5 * (a3 - a1), false) AS LivingArea_iqr_outlier_flag,
    coalesce(f.DaysOnMarket < d1 - 1.5 * (d3 - d1) OR f.DaysOnMarket > d3 + 1.5 * (d3 - d1), false) AS DaysOnMarket_iqr_outlier_flag
  FROM features f, bnd
),
fl2 AS (SELECT *, (ClosePrice_iqr_outlier_flag OR LivingArea_iqr_outlier_flag OR DaysOnMarket_iqr_outlier_flag) AS any_iqr_outlier_flag FROM fl),
flagged_out AS (SELECT *, (any_iqr_outlier_flag OR invalid_business_rule_flag) AS remove_from_analysis_flag FROM fl2)"""

REMOVE_OUTLIERS = _FLAGGED_OUT + "\nSELECT * FROM flagged_out"
RAW_TO_ANALYSIS_DATASET = _FLAGGED_OUT + "\nSELECT * FROM flagged_out WHERE NOT remove_from_analysis_flag"
IQR_OUTLIER_FLAGS = _FLAGGED_OUT + "\nSELECT ListingKey, ClosePrice, LivingArea, DaysOnMarket, ClosePrice_iqr_outlier_flag, LivingArea_iqr_outlier_flag, DaysOnMarket_iqr_outlier_flag FROM flagged_out"
OUTLIER_SUMMARY = _FLAGGED_OUT + """
SELECT count(*)::BIGINT AS rows_before_filtering, count_if(NOT remove_from_analysis_flag)::BIGINT AS rows_after_filtering,
 count_if(remove_from_analysis_flag)::BIGINT AS rows_removed, count_if(invalid_business_rule_flag)::BIGINT AS invalid_business_rule_rows,
 count_if(any_iqr_outlier_flag)::BIGINT AS any_iqr_outlier_rows FROM flagged_out"""
MEDIAN_BEFORE_AFTER = _FLAGGED_OUT + "\n" + "\nUNION ALL ".join(
    f"SELECT '{f}' AS field, median({f}) AS median_before_filtering, median({f}) FILTER (WHERE NOT remove_from_analysis_flag) AS median_after_filtering,"
    f" median({f}) FILTER (WHERE NOT remove_from_analysis_flag) - median({f}) AS median_change FROM flagged_out"
    for f in ("ClosePrice", "LivingArea", "DaysOnMarket")
)
IQR_REPORT = FEATURES_CTES + "\n" + "\nUNION ALL ".join(
    f"""SELECT '{f}' AS field, q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_bound, q3 + 1.5 * (q3 - q1) AS upper_bound,
  p01, p05, p50, p95, p99,
  (SELECT count_if({f} < q1 - 1.5 * (q3 - q1) OR {f} > q3 + 1.5 * (q3 - q1)) FROM features)::BIGINT AS outlier_count,
  (SELECT count_if({f} < q1 - 1.5 * (q3 - q1) OR {f} > q3 + 1.5 * (q3 - q1)) * 100.0 / count(*) FROM features) AS outlier_percent
FROM (SELECT quantile_cont({f}, 0.25) AS q1, quantile_cont({f}, 0.75) AS q3, quantile_cont({f}, 0.01) AS p01, quantile_cont({f}, 0.05) AS p05,
             quantile_cont({f}, 0.5) AS p50, quantile_cont({f}, 0.95) AS p95, quantile_cont({f}, 0.99) AS p99 FROM features)"""
    for f in ("ClosePrice", "LivingArea", "DaysOnMarket")
)
APPROX_IQR_BOUNDS = FEATURES_CTES + "\n" + "\nUNION ALL ".join(
    f"""SELECT '{f}' AS field, q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_bound, q3 + 1.5 * (q3 - q1) AS upper_bound
FROM (SELECT quantile_cont({f}, 0.25) AS q1, quantile_cont({f}, 0.75) AS q3 FROM features)"""
    for f in ("ClosePrice", "LivingArea", "DaysOnMarket")
)

PROFILE_CTES = "WITH " + window_ctes("profile").strip() + "," + scan_cte("scan", "sold_records", "sold", SOLD_COLUMNS) + f""",
prof AS (SELECT * EXCLUDE (lonfilled, latfilled) FROM scan),
pres AS (SELECT {', '.join(SOLD_OUT)} FROM scan WHERE {residential()})"""

PROPERTY_TYPE_COUNTS = PROFILE_CTES + """
SELECT PropertyType, count(*)::BIGINT AS RowCount, count(*) * 100.0 / sum(count(*)) OVER () AS Percent FROM prof GROUP BY 1 ORDER BY 2 DESC"""
TYPE_PROFILE = PROFILE_CTES + "\n" + "\nUNION ALL ".join(
    f"""SELECT '{c}' AS "Column", CASE WHEN count({c}) = 0 THEN 'float64'
  WHEN count_if(regexp_full_match({c}, '[+-]?[0-9]+')) = count({c}) THEN 'int64'
  WHEN count_if({num(c)} IS NOT NULL) = count({c}) THEN 'float64' ELSE 'object' END AS DataType FROM prof"""
    for c in SOLD_OUT
)
RESIDENTIAL_NULL_PROFILE = PROFILE_CTES + ",\nnp AS (" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS \"Column\", count_if({c} IS NULL)::BIGINT AS MissingCount, count_if({c} IS NULL) * 100.0 / count(*) AS MissingPercent FROM pres"
    for c in SOLD_OUT
) + ")\nSELECT *, MissingPercent > 90 AS Above90PercentMissing FROM np ORDER BY MissingPercent DESC"
HIGH_MISSING_COLUMNS = RESIDENTIAL_NULL_PROFILE.replace(
    "\nSELECT *, MissingPercent > 90 AS Above90PercentMissing FROM np ORDER BY MissingPercent DESC",
    "\nSELECT *, MissingPercent > 90 AS Above90PercentMissing, CASE WHEN \"Column\" IN ("
    + ", ".join(f"'{c}'" for c in ["ClosePrice", "ListPrice", "OriginalListPrice", "LivingArea", "LotSizeAcres", "BedroomsTotal", "BathroomsTotalInteger", "DaysOnMarket", "YearBuilt", "CloseDate", "ListingContractDate", "CountyOrParish", "City", "PropertyType"])
    + ") THEN 'Retain core field' ELSE 'Consider dropping' END AS DropRecommendation FROM np WHERE MissingPercent > 90",
)
HEADLINE_STATS = PROFILE_CTES + f"""
SELECT count_if({residential()}) * 100.0 / count(*) AS residential_share_percent,
  avg(CASE WHEN {residential()} THEN {num('ClosePrice')} END) AS average_close_price,
  median(CASE WHEN {residential()} THEN {num('ClosePrice')} END) AS median_close_price FROM prof"""
CLOSE_VS_LIST_SHARE = PROFILE_CTES + f""",
p AS (SELECT {num('ClosePrice')} AS c, {num('ListPrice')} AS l FROM pres),
q AS (SELECT * FROM p WHERE c IS NOT NULL AND l IS NOT NULL AND l > 0)
SELECT avg(CASE WHEN c > l THEN 1.0 ELSE 0.0 END) * 100 AS sold_above_list_percent,
       avg(CASE WHEN c < l THEN 1.0 ELSE 0.0 END) * 100 AS sold_below_list_percent,
       avg(CASE WHEN c = l THEN 1.0 ELSE 0.0 END) * 100 AS sold_at_list_percent FROM q"""
DATE_ORDER_VIOLATIONS = PROFILE_CTES + f"\nSELECT count_if({ts('CloseDate')} < {ts('ListingContractDate')})::BIGINT AS close_before_listing_rows FROM pres"
TOP_COUNTIES_BY_MEDIAN_PRICE = PROFILE_CTES + f"""
SELECT CountyOrParish, median({num('ClosePrice')}) AS ClosePriceNumeric FROM pres WHERE CountyOrParish IS NOT NULL
GROUP BY 1 ORDER BY 2 DESC NULLS LAST, 1 LIMIT 10"""

# Query name -> reference SQL.
LISTING_HISTORIES = (
    "WITH " + window_ctes("enrich").strip() + "," + scan_cte("listed", "listing_records", "listing", LISTING_COLUMNS)
    + "," + scan_cte("sold", "sold_records", "sold", SOLD_COLUMNS) + f""",
monthly AS (
  SELECT ListingKey, regexp_extract(source_file, '[0-9]{{6}}') AS month, max({num('OriginalListPrice')}) AS original, max({num('ListPrice')}) AS price
  FROM listed WHERE {residential()} AND ListingKey IS NOT NULL GROUP BY ALL
),
originals AS (SELECT ListingKey, arg_min(original, month) AS original FROM monthly WHERE original IS NOT NULL GROUP BY 1),
prices AS (
  SELECT ListingKey, '' AS month, original AS price FROM originals
  UNION ALL SELECT ListingKey, month, price FROM monthly WHERE price IS NOT NULL
),
cuts AS (
  SELECT ListingKey, count_if(price < earlier) AS price_cuts
  FROM (SELECT *, lag(price) OVER (PARTITION BY ListingKey ORDER BY month) AS earlier FROM prices) GROUP BY 1
),
offered AS (
  SELECT m.ListingKey, min(month) AS first_month, max(month) AS last_month, any_value(o.original) AS original_price,
         arg_max(price, month) FILTER (price IS NOT NULL) AS last_price, coalesce(any_value(c.price_cuts), 0) AS price_cuts
  FROM monthly m LEFT JOIN originals o USING (ListingKey) LEFT JOIN cuts c USING (ListingKey) GROUP BY 1
),
reports AS (
  SELECT ListingKey, regexp_extract(source_file, '[0-9]{{6}}') AS month, {ts('PurchaseContractDate')} AS contract,
         {ts('ContractStatusChangeDate')} AS status, {ts('CloseDate')} AS closed, {num('ClosePrice')} AS price
  FROM sold WHERE {residential()} AND ListingKey IS NOT NULL
),
current AS (
  SELECT * FROM reports
  QUALIFY contract IS NULL OR row_number() OVER (
    PARTITION BY ListingKey, CAST(contract AS DATE)
    ORDER BY month DESC, status DESC NULLS LAST, closed DESC NULLS LAST, price DESC NULLS LAST) = 1
),
latest AS (
  SELECT *, count(*) OVER (PARTITION BY ListingKey) AS sales FROM current
  QUALIFY row_number() OVER (PARTITION BY ListingKey ORDER BY closed DESC NULLS LAST, price DESC NULLS LAST) = 1
)
SELECT ListingKey, first_month, last_month, original_price, last_price, CAST(price_cuts AS BIGINT) AS price_cuts,
       coalesce(sales, 0) AS sales, closed AS close_date, price AS close_price
FROM offered FULL JOIN latest USING (ListingKey)"""
)


def _numbers_of_files(scan: str, feed: str, columns: list[str]) -> str:
    return "\nUNION ALL ".join(
        f"SELECT '{feed}' AS feed, regexp_extract(source_file, '[0-9]{{6}}') AS month, '{c}' AS field, {num(c)} AS value FROM {scan}"
        for c in CLEAN_NUMERIC if c in columns
    )


# Every value of two neighbouring files is compared with the shares of both files up to it.
FEED_DRIFT = (
    "WITH " + window_ctes("combine").strip() + "," + scan_cte("listed", "listing_records", "listing", LISTING_COLUMNS)
    + "," + scan_cte("sold", "sold_records", "sold", SOLD_COLUMNS) + f""",
numbers AS ({_numbers_of_files('sold', 'sold', SOLD_COLUMNS)}
UNION ALL {_numbers_of_files('listed', 'listing', LISTING_COLUMNS)}),
files AS (
  SELECT *, lag(month) OVER (PARTITION BY feed, field ORDER BY month) AS earlier, lag(n) OVER (PARTITION BY feed, field ORDER BY month) AS earlier_n
  FROM (SELECT feed, month, field, count(value) AS n, 100.0 * (count(*) - count(value)) / count(*) AS missing_percent FROM numbers GROUP BY ALL)
),
sides AS (
  SELECT f.feed, f.month, f.field, v.value, CASE WHEN v.month = f.month THEN 1.0 / f.n ELSE -1.0 / f.earlier_n END AS step
  FROM files f JOIN numbers v ON v.feed = f.feed AND v.field = f.field AND v.month IN (f.month, f.earlier)
  WHERE v.value IS NOT NULL AND f.n > 0 AND f.earlier_n > 0
),
gaps AS (SELECT *, abs(sum(step) OVER (PARTITION BY feed, month, field ORDER BY value RANGE UNBOUNDED PRECEDING)) AS gap FROM sides)
SELECT f.feed, f.month, f.field, f.missing_percent, max(g.gap) AS distance
FROM files f LEFT JOIN gaps g USING (feed, month, field) GROUP BY ALL"""
)

# Every two sales are compared.
DISTRICT_PRICE_GAPS = _FLAGGED_OUT + """,
s AS (
  SELECT UnifiedSchoolDistrict AS district, PropertySubType AS kind, radians(Latitude) AS lat, radians(Longitude) AS lon,
         CAST(CloseDate AS DATE) AS day, price_per_sqft AS price
  FROM flagged_out WHERE NOT remove_from_analysis_flag AND price_per_sqft > 0
)
SELECT a.district AS district_a, b.district AS district_b, count(*) AS neighbour_pairs, median(a.price / b.price) AS median_price_ratio
FROM s a JOIN s b ON a.district < b.district AND a.kind = b.kind AND abs(a.day - b.day) <= 180
WHERE 2 * 6371008.8 * asin(sqrt(least(1.0, pow(sin((b.lat - a.lat) / 2), 2) + cos(a.lat) * cos(b.lat) * pow(sin((b.lon - a.lon) / 2), 2)))) <= 2000
GROUP BY ALL"""

REFERENCE_SQL = {
    "district_price_gaps": DISTRICT_PRICE_GAPS,
    "listing_histories": LISTING_HISTORIES,
    "feed_drift": FEED_DRIFT,
    "month_window": MONTH_WINDOW,
    "file_manifest": FILE_MANIFEST,
    "monthly_scan_sold": MONTHLY_SCAN_SOLD,
    "monthly_scan_listings": MONTHLY_SCAN_LISTINGS,
    "residential_filter": RESIDENTIAL_FILTER,
    "combine_sold_residential": COMBINE_SOLD_RESIDENTIAL,
    "combine_listings_residential": COMBINE_LISTINGS_RESIDENTIAL,
    "row_audit": ROW_AUDIT,
    "rate_series_scan": RATE_SERIES_SCAN,
    "monthly_rate_mean": MONTHLY_RATE_MEAN,
    "enrich_sold_with_rates": ENRICH_SOLD_WITH_RATES,
    "enrich_listings_with_rates": ENRICH_LISTINGS_WITH_RATES,
    "rate_join_coverage": RATE_JOIN_COVERAGE,
    "sold_rate_preview": SOLD_RATE_PREVIEW,
    "listing_rate_preview": LISTING_RATE_PREVIEW,
    "coerce_numeric": COERCE_NUMERIC,
    "coerce_dates": COERCE_DATES,
    "drop_metadata_columns": DROP_METADATA_COLUMNS,
    "fill_unknown": FILL_UNKNOWN,
    "timeline_flags": TIMELINE_FLAGS,
    "coordinate_flags": COORDINATE_FLAGS,
    "invalid_numeric_flags": INVALID_NUMERIC_FLAGS,
    "flag_counts": FLAG_COUNTS,
    "clean_sold": CLEAN_SOLD,
    "cleaned_missing_profile": CLEANED_MISSING_PROFILE,
    "sale_metrics": SALE_METRICS,
    "metric_ready_filter": METRIC_READY_FILTER,
    "summary_ready_filter": SUMMARY_READY_FILTER,
    "valid_geo_points": VALID_GEO_POINTS,
    "project_sale_points": PROJECT_SALE_POINTS,
    "district_point_matches": DISTRICT_POINT_MATCHES,
    "assign_unified_district": ASSIGN_UNIFIED_DISTRICT,
    "spatial_match_stats": SPATIAL_MATCH_STATS,
    "build_features": BUILD_FEATURES,
    "metric_null_counts": METRIC_NULL_COUNTS,
    "county_segment_summary": COUNTY_SEGMENT_SUMMARY,
    "property_segment_summary": PROPERTY_SEGMENT_SUMMARY,
    "area_segment_summary": AREA_SEGMENT_SUMMARY,
    "list_office_summary": LIST_OFFICE_SUMMARY,
    "buyer_office_summary": BUYER_OFFICE_SUMMARY,
    "office_pair_summary": OFFICE_PAIR_SUMMARY,
    "district_segment_summary": DISTRICT_SEGMENT_SUMMARY,
    "county_summary_top10": COUNTY_SUMMARY_TOP10,
    "metric_sample": METRIC_SAMPLE,
    "strict_county_summary": STRICT_COUNTY_SUMMARY,
    "strict_property_summary": STRICT_PROPERTY_SUMMARY,
    "strict_area_summary": STRICT_AREA_SUMMARY,
    "strict_office_pair_summary": STRICT_OFFICE_PAIR_SUMMARY,
    "type_profile": TYPE_PROFILE,
    "property_type_counts": PROPERTY_TYPE_COUNTS,
    "residential_null_profile": RESIDENTIAL_NULL_PROFILE,
    "high_missing_columns": HIGH_MISSING_COLUMNS,
    "headline_stats": HEADLINE_STATS,
    "close_vs_list_share": CLOSE_VS_LIST_SHARE,
    "date_order_violations": DATE_ORDER_VIOLATIONS,
    "top_counties_by_median_price": TOP_COUNTIES_BY_MEDIAN_PRICE,
    "profile_sold": PROFILE_SOLD,
}
