"""Training data selection and preparation of the price model's eight numeric features."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listinglake.functions.measures import PRICE_CATEGORIES, rooms_total
from listinglake.operators.gold import UNKNOWN, fill_unknown
from listinglake.scale.joins import Lookup
from listinglake.scale.parallelism import run_concurrently
from listinglake.scale.ranking import with_sort_position

MIN_TRAINING_ROWS = 100
TEST_FRACTION = 0.2
SEED = 42

# Model features, in feature vector order.
NUMERIC_FEATURES = (
    "area",
    "bedrooms",
    "bathrooms",
    "rooms_total",
    "latitude",
    "longitude",
)
MODEL_FEATURES = (*NUMERIC_FEATURES, "city_encoded", "district_encoded")

LOCATION_COLUMNS = ("city", "district")
UNSEEN_LOCATION_CODE = -1

# Listing columns required for training and scoring.
LISTING_COLUMNS = ("id", "price", *NUMERIC_FEATURES, *LOCATION_COLUMNS)


def select_training_rows(features: DataFrame) -> DataFrame:
    """Select the training columns of listings with a positive price and area."""
    return features.filter("price > 0 AND area > 0").select(*LISTING_COLUMNS)


def has_enough_training_rows(df: DataFrame, min_rows: int = MIN_TRAINING_ROWS) -> bool:
    """Return whether `df` has at least `min_rows` rows, stopping the scan once they are found."""
    return len(df.select().take(min_rows)) >= min_rows


def training_stats(features: DataFrame) -> DataFrame:
    """Return summary statistics for listings with a non-null price and area, including zeros."""
    return features.filter("price IS NOT NULL AND area IS NOT NULL").selectExpr(
        "count(*) AS total_records",
        "count(DISTINCT city) AS unique_cities",
        "avg(price) AS avg_price",
        "stddev_samp(price) AS std_price",
        "avg(area) AS avg_area",
        "stddev_samp(area) AS std_area",
        "avg(price_per_sqm) AS avg_price_per_sqm",
        *(
            f"count_if(price_category = '{category}') AS {category.lower()}_count"
            for category in PRICE_CATEGORIES
        ),
    )


def hash_bucket(num_buckets: int, seed: int = SEED) -> Column:
    """Hash each id to a bucket in [0, `num_buckets`), independent of row order and partitioning."""
    return F.expr(f"pmod(xxhash64({seed}, id), {num_buckets})")


def assign_train_test_split(
    df: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add a `split` column ('train' or 'test'). Assignments are stable as the table grows."""
    num_buckets = 1_000_000
    is_test = hash_bucket(num_buckets, seed) < round(test_fraction * num_buckets)
    return df.withColumn("split", F.when(is_test, "test").otherwise("train"))


def with_rooms_total(listings: DataFrame) -> DataFrame:
    """Add `rooms_total`, the only model input missing from the Silver layer."""
    return listings.withColumn(
        "rooms_total", rooms_total(F.col("bedrooms"), F.col("bathrooms"))
    )


@dataclass(frozen=True)
class PlaceCodes:
    """Label encodings for cities and districts: zero-based, in name order, with null as 'Unknown'.

    Misspellings make the cardinality grow with the data, so the encodings are joined as lookup
    tables instead of being held in memory like the labels of a `StringIndexer`.
    """

    lookups: dict[str, Lookup]

    @classmethod
    def fit(cls, df: DataFrame) -> "PlaceCodes":
        def fit_lookup(column: str) -> Lookup:
            names = (
                fill_unknown(df, [column])
                .selectExpr(f"{column} AS place_name")
                .distinct()
            )
            code_expr = f"int(sort_position - 1) AS {column}_encoded"
            codes = with_sort_position(names, ["place_name"]).selectExpr(
                "place_name", code_expr
            )
            return Lookup(codes, ["place_name"])

        lookups = run_concurrently(
            df.sparkSession,
            *(partial(fit_lookup, column) for column in LOCATION_COLUMNS),
        )
        return cls(dict(zip(LOCATION_COLUMNS, lookups)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PlaceCodes":
        def read_lookup(column: str) -> Lookup:
            reader = spark.read.schema(f"place_name string, {column}_encoded int")
            return Lookup(
                reader.parquet(f"{path}/{column}"), ["place_name"], stored=True
            )

        return cls({column: read_lookup(column) for column in LOCATION_COLUMNS})

    def save(self, path: str) -> None:
        for column, lookup in self.lookups.items():
            lookup.rows.write.parquet(f"{path}/{column}")

    def encode_labels(self, df: DataFrame) -> DataFrame:
        """Add `city_encoded` and `district_encoded`. Unseen names are encoded as -1."""
        for column, lookup in self.lookups.items():
            keyed_df = df.selectExpr("*", f"nvl({column}, '{UNKNOWN}') AS place_name")
            df = lookup.attach(keyed_df, "left").drop("place_name")
        return df.fillna(
            UNSEEN_LOCATION_CODE, [f"{column}_encoded" for column in LOCATION_COLUMNS]
        )


def training_matrix(df: DataFrame, codes: PlaceCodes) -> DataFrame:
    """Select the id, the eight model features (nulls filled with 0) and the price."""
    numeric_exprs = [f"nvl(double({name}), 0) AS {name}" for name in NUMERIC_FEATURES]
    encoded_columns = [f"{column}_encoded" for column in LOCATION_COLUMNS]
    return codes.encode_labels(df).selectExpr(
        "id", *numeric_exprs, *encoded_columns, "price"
    )


def assemble_features(df: DataFrame, codes: PlaceCodes) -> DataFrame:
    """Add the `training_matrix` features as a `features` array; other columns keep their nulls."""
    feature_exprs = ", ".join(f"nvl(double({name}), 0)" for name in MODEL_FEATURES)
    return codes.encode_labels(df).selectExpr(
        *df.columns, f"array({feature_exprs}) AS features"
    )
