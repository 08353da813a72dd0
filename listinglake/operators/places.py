"""Location data quality checks. Incorrect locations fragment market groups and bias the model."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listinglake.operators.gold import UNKNOWN
from listinglake.scale.checkpoints import materialize
from listinglake.scale.joins import lookup_join
from listinglake.scale.ranking import quantile, running_total

MAX_KM_FROM_CITY = 100.0
EARTH_RADIUS_KM = 6371.0

# Affixes to strip from a city name: a dash-separated address prefix, the Vietnamese words for
# city or province, surrounding whitespace (including non-breaking spaces) and trailing periods.
CITY_AFFIX_PATTERN = (
    r"(?siu)\A(?:.* - )?[\s\xa0]*(?:(?:tp\.|thành phố |tỉnh ) *)?|[\s\xa0.]+\z"
)


def find_spelling_variants(silver: DataFrame) -> DataFrame:
    """Return city spelling variants with their suggested canonical name and row count.

    Names match if they differ only in case, Unicode normalization form or affixes, and the most
    frequent is suggested. Matching is accent-sensitive, as accents distinguish Vietnamese words.
    """
    spellings = materialize(
        silver.groupBy("city")
        .agg(F.count("*").alias("row_count"))
        .withColumn("name", F.regexp_replace("city", CITY_AFFIX_PATTERN, ""))
        .filter("name != ''")
    )
    window = Window.partitionBy(F.collate("name", "UNICODE_CI")).orderBy(
        F.desc("uses"), "name"
    )
    suggestions = (
        spellings.groupBy("name")
        .agg(F.sum("row_count").alias("uses"))
        .select("name", F.first("name").over(window).alias("suggested_city"))
    )
    joined = lookup_join(spellings, suggestions, ["name"])
    return joined.filter("city != suggested_city").select(
        "city", "suggested_city", "row_count"
    )


def find_coordinate_outliers(
    features: DataFrame, max_km: float = MAX_KM_FROM_CITY
) -> DataFrame:
    """Find listings over `max_km` from their city's centre and flag likely swapped coordinates.

    The centre is the median of the city's coordinates, which is robust to outliers.
    """
    geocoded = features.filter(
        f"city NOT IN ('', '{UNKNOWN}') AND latitude IS NOT NULL AND longitude IS NOT NULL"
    ).select("id", "city", "latitude", "longitude")
    coordinates = geocoded.unpivot("city", ["latitude", "longitude"], "axis", "degrees")
    histogram = coordinates.groupBy("city", "axis", "degrees").count()
    city_centres = (
        running_total(histogram, ["city", "axis"], ["degrees"], "count")
        .groupBy("city", "axis")
        .agg(quantile("degrees", 0.5).alias("degrees"))
        .groupBy("city")
        .pivot("axis", ["latitude", "longitude"])
        .max("degrees")
        .toDF("city", "city_latitude", "city_longitude")
    )
    return (
        lookup_join(geocoded, city_centres, ["city"])
        .select(
            *geocoded.columns,
            _km_from_centre("latitude", "longitude").alias("distance_km"),
            (_km_from_centre("longitude", "latitude") <= max_km).alias("looks_swapped"),
        )
        .filter(F.col("distance_km") > max_km)
    )


def _km_from_centre(latitude: str, longitude: str) -> Column:
    """Compute the great-circle distance to the city centre in km using the haversine formula."""
    haversine = f"""pow(sin(radians({latitude} - city_latitude) / 2), 2)
        + cos(radians({latitude})) * cos(radians(city_latitude))
        * pow(sin(radians({longitude} - city_longitude) / 2), 2)"""
    return (
        2 * EARTH_RADIUS_KM * F.expr(f"asin(sqrt(least(greatest({haversine}, 0), 1)))")
    )
