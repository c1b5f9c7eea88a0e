"""Flat sale listing jobs: missing-value profiling, statistics and de-duplication.

A value is missing when it is NULL or, in a double column, NaN.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.clean import dedup_by, fill_median, flag_missing, missing_count, select_kind
from tablewright.operators.profile import (box_stats, describe, describe_text, histogram, key_counts, missing_cells,
                                           missing_distribution, missing_map, missing_percent,
                                           top_groups)
from tablewright.operators.quantiles import exact_quantiles
from tablewright.operators.reshape import with_subtotals
from tablewright.session import job_path, read_table
from tablewright.sources.files import read_csv
from tablewright.sources.sinks import replace_table

# The seven columns that identify a listing apart from its surrogate id.
LISTING_KEY = ["deal_date", "full_sq", "life_sq", "floor", "build_year", "num_room", "price_doc"]
SPARSE_LIMIT = 35
MISSING_MARKER = "_MISSING_"
FOLDS = 5
PRIOR_DEALS = 100


def listings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "listings")


def clean(raw: DataFrame) -> DataFrame:
    """Count missing values per row, fill life_sq with its exact median and sub_area with a
    marker, then keep the row with the smallest id per seven-column key."""
    counted = raw.withColumn("num_missing", missing_count(raw, raw.columns))
    filled = fill_median(counted, "life_sq").withColumn(
        "sub_area", F.coalesce(F.col("sub_area"), F.lit(MISSING_MARKER)))
    return dedup_by(filled, LISTING_KEY, "id")


def clean_listings(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The cleaned listings, written to the cleaned-listings table."""
    return replace_table(clean(listings(spark, folder)),
                         out or job_path(spark, folder, "listings_clean"))


def square_metre_prices(cleaned: DataFrame) -> DataFrame:
    """(sub_area, product_type, month, sqm_price) of the cleaned listings that have a floor area."""
    area = F.col("full_sq")
    return cleaned.where((area > 0) & ~F.isnan(area)).select(
        "sub_area", "product_type", F.left("deal_date", F.lit(7)).alias("month"), (F.col("price_doc") / area).alias("sqm_price"))


def listing_area_prices(spark: SparkSession, folder: str) -> DataFrame:
    """(sub_area, month, deals, median_sqm_price) of the cleaned listings that have a floor area."""
    priced = square_metre_prices(clean(listings(spark, folder))).select(F.struct("sub_area", "month").alias("place"), "sqm_price")
    medians = exact_quantiles(priced, "place", "sqm_price", [0.5], ["median_sqm_price"])
    return medians.select("place.*", F.col("n").alias("deals"), "median_sqm_price")


def listing_price_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Median price per square metre by district, product type and month, with all subtotals (NULL: all)."""
    levels = with_subtotals(square_metre_prices(clean(listings(spark, folder))), ["sub_area", "product_type", "month"])
    medians = exact_quantiles(levels, "level", "sqm_price", [0.5], ["median_sqm_price"])
    return medians.select("level.*", F.col("n").alias("deals"), "median_sqm_price")


def price_estimates(cleaned: DataFrame) -> DataFrame:
    """(id, price_doc, estimated_price): what each listing would fetch by the prices of others.

    Listings are dealt into ``FOLDS`` parts, and each part is priced from the other parts, so a
    listing's own price never counts. A square metre costs the geometric mean of the district's
    median and the median of all districts, in which the latter weighs as much as ``PRIOR_DEALS``
    deals. An area beyond the outermost thousandths of all areas counts as that thousandth, and a
    missing one as the median area. Without any price in the other parts the estimate is 0.
    """
    fold = F.pmod(F.xxhash64("id"), F.lit(FOLDS)).cast("int")
    area = F.when((F.col("full_sq") > 0) & ~F.isnan("full_sq"), F.col("full_sq"))
    rows = cleaned.select("id", "price_doc", "sub_area", area.alias("area"), fold.alias("fold"))
    deals = rows.where("price_doc > 0 and area is not null").withColumn(
        "fold", F.explode(F.expr(f"filter(sequence(0, {FOLDS - 1}), other -> other <> fold)")))
    # NULL stands for all districts; the cleaned listings name a missing one.
    levels = F.array(*[F.struct("fold", district.alias("sub_area")) for district in (F.col("sub_area"), F.lit(None).cast("string"))])
    medians = exact_quantiles(deals.select(F.explode(levels).alias("level"), (F.col("price_doc") / F.col("area")).alias("sqm_price")),
                              "level", "sqm_price", [0.5], ["sqm_price"]).select("level.*", "n", "sqm_price")
    overall = medians.where("sub_area is null").select("fold", F.col("sqm_price").alias("usual"))
    local = medians.where("sub_area is not null")
    areas = exact_quantiles(rows, None, "area", [0.001, 0.5, 0.999], ["least", "middle", "most"]).drop("n")
    priced = rows.join(local, ["fold", "sub_area"], "left").join(overall, "fold", "left").join(F.broadcast(areas), F.lit(True), "left")
    deals_here = F.coalesce("n", F.lit(0))
    sqm_price = F.exp((deals_here * F.log(F.coalesce("sqm_price", "usual")) + PRIOR_DEALS * F.log("usual")) / (deals_here + PRIOR_DEALS))
    size = F.when(F.col("area").isNull(), F.col("middle")).otherwise(F.least(F.greatest("area", "least"), "most"))
    return priced.select("id", "price_doc", F.coalesce(size * sqm_price, F.lit(0.0)).alias("estimated_price"))


def listing_price_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """The price to expect for every cleaned listing, to find sales far from the usual price."""
    return price_estimates(clean(listings(spark, folder)))


def listing_sparse_rows(spark: SparkSession, folder: str) -> DataFrame:
    """(id, num_missing) of listings missing at most 35 values."""
    raw = listings(spark, folder)
    counted = raw.select("id", missing_count(raw).alias("num_missing"))
    return counted.where(F.col("num_missing") <= SPARSE_LIMIT)


def listing_missing_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return missing_distribution(listings(spark, folder))


def listing_null_percent(spark: SparkSession, folder: str) -> DataFrame:
    return missing_percent(listings(spark, folder))


def listing_missing_map(spark: SparkSession, folder: str) -> DataFrame:
    return missing_map(listings(spark, folder), "id", 1000)


def listing_missing_flags(spark: SparkSession, folder: str) -> DataFrame:
    return missing_cells(listings(spark, folder), "id")


def listing_describe(spark: SparkSession, folder: str) -> DataFrame:
    numbers = select_kind(listings(spark, folder), "numeric").drop("id")
    return describe(numbers, numbers.columns)


def listing_describe_approx(spark: SparkSession, folder: str) -> DataFrame:
    numbers = select_kind(listings(spark, folder), "numeric").drop("id")
    return describe(numbers, numbers.columns, approx=True)


def listing_text_describe(spark: SparkSession, folder: str) -> DataFrame:
    """Values, different values and the most common value of every column that is not numeric."""
    return describe_text(select_kind(listings(spark, folder), "other"))


def life_sq_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return histogram(listings(spark, folder), "life_sq", 100)


def life_sq_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    return box_stats(listings(spark, folder), "life_sq", "product_type")


def listing_top_key_groups(spark: SparkSession, folder: str) -> DataFrame:
    return top_groups(listings(spark, folder), LISTING_KEY, 20)


def listing_dedup_ignoring_id(spark: SparkSession, folder: str) -> DataFrame:
    return listings(spark, folder).drop("id").distinct()


def listing_median_fill(spark: SparkSession, folder: str) -> DataFrame:
    return fill_median(listings(spark, folder).select("id", "life_sq"), "life_sq")


def listing_missing_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Listings with a boolean ``<column>_ismissing`` for every column missing somewhere and
    the row's ``num_missing``: the wide form of the missing-value flags."""
    return flag_missing(listings(spark, folder))


def listing_key_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Listing ids per seven-column key (NULL keys grouped together), to size duplicates."""
    return key_counts(listings(spark, folder), LISTING_KEY, "id")


def read_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read delimited listing text, inferring each column's type from the whole file."""
    return read_csv(spark, path, sep=",", infer=True)


LISTING_COLUMNS = (
    ["id", "deal_date", "sub_area", "full_sq", "life_sq", "floor", "max_floor", "material",
     "build_year", "num_room", "kitch_sq", "state", "product_type", "price_doc",
     "hospital_beds_raion", "dist_school_km", "dist_clinic_km", "dist_park_km",
     "dist_station_km", "dist_center_km", "dist_river_km", "dist_mall_km", "dist_stadium_km",
     "dist_market_km", "dist_pharmacy_km", "walk_min_station", "drive_min_center",
     "pop_district", "pop_young", "pop_working", "pop_senior", "green_share",
     "industrial_share", "schools_1km", "clinics_1km", "cafes_1km", "shops_1km", "sport_1km",
     "chapels_1km", "offices_1km", "parks_2km", "cafes_2km", "shops_2km", "offices_2km",
     "sport_2km", "avg_price_cafe", "noise_index", "air_index", "crime_index", "lights_index",
     "water_index", "roads_index", "parking_index", "transit_index", "build_count_district"])
TEXT_COLUMNS = {"deal_date", "sub_area", "product_type"}
WHOLE_COLUMNS = {"id", "price_doc"}


def _m(c: str) -> str:
    if c in TEXT_COLUMNS or c in WHOLE_COLUMNS:
        return f"({c} IS NULL)"
    return f"({c} IS NULL OR isnan({c}))"


NUM_MISSING_SQL = "CAST(" + " + ".join(f"CAST({_m(c)} AS INTEGER)" for c in LISTING_COLUMNS) + " AS INTEGER)"

LISTING_SPARSE_ROWS_SQL = f"""
SELECT id, num_missing FROM (SELECT id, {NUM_MISSING_SQL} AS num_missing FROM listings)
WHERE num_missing <= {SPARSE_LIMIT}"""

LISTING_MISSING_DISTRIBUTION_SQL = f"""
SELECT {NUM_MISSING_SQL} AS num_missing, count(*) AS n FROM listings GROUP BY 1"""

LISTING_NULL_PERCENT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS col_name, CAST(round_even(100.0 * count_if({_m(c)}) / count(*), 0) AS INTEGER) AS pct FROM listings"
    for c in LISTING_COLUMNS)

LISTING_MISSING_FLAGS_SQL = " UNION ALL ".join(
    f"SELECT id, '{c}' AS col_name FROM listings WHERE {_m(c)}" for c in LISTING_COLUMNS)

LISTING_MISSING_MAP_SQL = "WITH r AS (SELECT *, (row_number() OVER (ORDER BY id) - 1) // 1000 AS block FROM listings) " + \
    " UNION ALL ".join(
        f"SELECT CAST(block AS BIGINT) AS block, '{c}' AS col_name, avg(CAST({_m(c)} AS INTEGER)) AS missing_share FROM r GROUP BY block"
        for c in LISTING_COLUMNS)

NUMERIC_COLUMNS = [c for c in LISTING_COLUMNS if c not in TEXT_COLUMNS and c != "id"]


def _clean_num(c: str) -> str:
    return f"CAST({c} AS DOUBLE)" if c in WHOLE_COLUMNS else f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


LISTING_DESCRIBE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS col_name, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75,
       max(v) AS max FROM (SELECT {_clean_num(c)} AS v FROM listings)"""
    for c in NUMERIC_COLUMNS)

LIFE_SQ_HISTOGRAM_SQL = """
WITH v AS (SELECT life_sq AS x FROM listings WHERE life_sq IS NOT NULL AND NOT isnan(life_sq)),
s AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 100.0 AS w FROM v),
b AS (SELECT CASE WHEN w = 0 THEN 0 ELSE least(CAST(floor((x - lo) / w) AS INTEGER), 99) END AS bin
      FROM v, s),
c AS (SELECT bin, count(*) AS n FROM b GROUP BY bin)
SELECT CAST(g.bin AS INTEGER) AS bin, lo + g.bin * w AS lower, lo + (g.bin + 1) * w AS upper,
       coalesce(n, 0) AS n
FROM (SELECT range AS bin FROM range(100)) g CROSS JOIN s LEFT JOIN c ON c.bin = g.bin"""

LIFE_SQ_BOX_STATS_SQL = """
WITH v AS (SELECT product_type, life_sq AS x FROM listings WHERE life_sq IS NOT NULL AND NOT isnan(life_sq)),
q AS (SELECT product_type, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM v GROUP BY product_type)
SELECT q.product_type, n, q1, median, q3,
       min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1) AND x <= q3 + 1.5 * (q3 - q1)) AS lower_whisker,
       max(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1) AND x <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS outliers
FROM q JOIN v ON q.product_type IS NOT DISTINCT FROM v.product_type
GROUP BY q.product_type, n, q1, median, q3"""

_KEY = ", ".join(LISTING_KEY)
_KEY_ORDER = ", ".join(f"{c} ASC NULLS FIRST" for c in LISTING_KEY)

LISTING_TOP_KEY_GROUPS_SQL = f"""
SELECT {_KEY}, n, CAST(row_number() OVER (ORDER BY n DESC, {_KEY_ORDER}) AS INTEGER) AS rank
FROM (SELECT {_KEY}, count(*) AS n FROM listings GROUP BY {_KEY})
ORDER BY n DESC, {_KEY_ORDER} LIMIT 20"""

LISTING_DEDUP_IGNORING_ID_SQL = f"SELECT DISTINCT {', '.join(LISTING_COLUMNS[1:])} FROM listings"

_MEDIAN = "(SELECT quantile_cont(life_sq, 0.5) FROM listings WHERE life_sq IS NOT NULL AND NOT isnan(life_sq))"

LISTING_MEDIAN_FILL_SQL = f"""
SELECT id, CASE WHEN life_sq IS NULL OR isnan(life_sq) THEN {_MEDIAN} ELSE life_sq END AS life_sq
FROM listings"""

_OUT = ", ".join(c if c not in ("life_sq", "sub_area") else
                 ("CASE WHEN life_sq IS NULL OR isnan(life_sq) THEN " + _MEDIAN + " ELSE life_sq END AS life_sq"
                  if c == "life_sq" else f"coalesce(sub_area, '{MISSING_MARKER}') AS sub_area")
                 for c in LISTING_COLUMNS)

CLEAN_LISTINGS_SQL = f"""
WITH f AS (SELECT {_OUT}, {NUM_MISSING_SQL} AS num_missing FROM listings)
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY {_KEY} ORDER BY id) AS rn FROM f) WHERE rn = 1"""

LISTING_KEY_COUNTS_SQL = f"SELECT {_KEY}, count(id) AS n FROM listings GROUP BY {_KEY}"

LISTING_AREA_PRICES_SQL = f"""
SELECT sub_area, deal_date[1:7] AS month, count(*) AS deals, median(price_doc / full_sq) AS median_sqm_price
FROM ({CLEAN_LISTINGS_SQL}) WHERE full_sq > 0 AND NOT isnan(full_sq) GROUP BY ALL"""

LISTING_PRICE_TOTALS_SQL = f"""
SELECT sub_area, product_type, deal_date[1:7] AS month, count(*) AS deals, median(price_doc / full_sq) AS median_sqm_price
FROM ({CLEAN_LISTINGS_SQL}) WHERE full_sq > 0 AND NOT isnan(full_sq) GROUP BY CUBE (sub_area, product_type, deal_date[1:7])"""

LISTING_TEXT_DESCRIBE_SQL = " UNION ALL ".join(f"""
SELECT '{c}' AS col_name, coalesce(sum(n), 0) AS n, count(v) AS n_distinct,
       arg_max(v, (n, -r)) AS top_value, coalesce(max(n), 0) AS top_count
FROM (SELECT {c} AS v, count(*) AS n, row_number() OVER (ORDER BY {c}) AS r FROM listings WHERE {c} IS NOT NULL GROUP BY {c})"""
    for c in ("deal_date", "sub_area", "product_type"))
