"""Data quality audits for data dropped or missed between the raw payloads and Gold."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listinglake.functions import parsing
from listinglake.functions.payload import (
    UNKNOWN_ID,
    json_type,
    parse_typed_payload,
    payload_field,
)
from listinglake.operators.gold import (
    MIN_QUALITY_SCORE,
    best_row_per_id,
    fill_unknown,
    apply_quality_gate,
)
from listinglake.operators.silver import NUMBER_FIELDS, with_partial_document
from listinglake.scale.checkpoints import materialize_with_metrics
from listinglake.scale.joins import lookup_join


def profile_payload_keys(bronze: DataFrame) -> DataFrame:
    """Report the row count and first and last seen times per top-level key and JSON type."""
    fields = F.explode(parse_typed_payload(F.col("raw_data"))).alias(
        "member_key", "value"
    )
    return (
        bronze.select(fields, "ingested_at")
        .groupBy("member_key", json_type(F.col("value")).alias("json_type"))
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("min(ingested_at) AS first_seen"),
            F.expr("max(ingested_at) AS last_seen"),
        )
    )


def parse_failures(bronze: DataFrame) -> DataFrame:
    """Count each numeric field's unparseable values by pattern, masking digit sequences as '9'.

    Parseable values are counted under a null `shape` in the same pass, which gives each field's
    total without parsing the payloads again.
    """
    stack_args = []
    for name, (key, parse) in NUMBER_FIELDS.items():
        text = payload_field(F.col("document"), key)
        stack_args += [F.lit(name), text, parse(text).isNull()]
    unpivot = F.stack(F.lit(len(NUMBER_FIELDS)), *stack_args).alias(
        "field_name", "text", "failed"
    )
    pattern = F.expr("if(failed, regexp_replace(text, '[0-9]+', '9'), NULL) AS shape")
    pattern_counts, totals = materialize_with_metrics(
        with_partial_document(bronze, [key for key, _ in NUMBER_FIELDS.values()])
        .select(unpivot)
        .filter("text IS NOT NULL")
        .groupBy("field_name", pattern, F.expr("if(failed, text, NULL) AS text"))
        .count()
        .groupBy("field_name", "shape")
        .agg(F.expr("sum(count) AS failed_rows"), F.expr("min(text) AS example")),
        *(
            F.expr(f"sum(if(field_name = '{name}', failed_rows, 0)) AS {name}")
            for name in NUMBER_FIELDS
        ),
    )
    totals_by_field = F.create_map(
        *(F.lit(item) for pair in totals.items() for item in pair)
    )
    failure_rate = F.col("failed_rows") / totals_by_field[F.col("field_name")]
    return pattern_counts.filter("shape IS NOT NULL").select(
        "field_name", "shape", "failed_rows", failure_rate.alias("share"), "example"
    )


def compare_quality_scores(silver: DataFrame) -> DataFrame:
    """Count rows by stored score (raw field presence) and parsed score (valid parsed values)."""
    checks = (
        "price > 0",
        "area > 0",
        "location != ''",
        "bedrooms IS NOT NULL",
        "city != ''",
    )
    parsed_points = " + ".join(f"if({check}, 1, 0)" for check in checks)
    return silver.groupBy(
        F.expr("int(round(data_quality_score * 5)) AS stored_points"),
        F.expr(f"{parsed_points} AS parsed_points"),
    ).agg(
        F.expr("count(*) AS record_count"),
        F.expr("count_if(price > 0) AS priced_count"),
    )


def summarize_quality_gate(
    silver: DataFrame, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Count quality gate passes, failures by reason, and fully rejected listings per city."""
    flagged = fill_unknown(silver, ["city"]).selectExpr(
        "id",
        "city",
        f"data_quality_score < {float(min_score)}D AS low",
        "(price > 0) IS NOT TRUE AS unpriced",
    )
    rejected_ids = (
        flagged.groupBy("id")
        .agg(F.expr("every(low OR unpriced) AS lost"))
        .filter("lost")
    )
    rejected_counts = (
        lookup_join(
            flagged.filter("low OR unpriced"), rejected_ids, ["id"], "left_semi"
        )
        .groupBy("city")
        .agg(F.count_distinct("id").alias("lost_ids"))
    )
    city_stats = flagged.groupBy("city").agg(
        F.expr("count(*) AS total_rows"),
        F.expr("count_if(NOT low AND NOT unpriced) AS passed_rows"),
        F.expr("count_if(low AND NOT unpriced) AS low_score_only"),
        F.expr("count_if(unpriced AND NOT low) AS unpriced_only"),
        F.expr("count_if(low AND unpriced) AS failed_both"),
        F.expr("count_if(NOT low AND NOT unpriced) / count(*) AS pass_share"),
    )
    return city_stats.join(rejected_counts, "city", "left").fillna(0, ["lost_ids"])


def reconcile_layers(layers: Mapping[str, DataFrame]) -> DataFrame:
    """Count ids by the combination of layers they occur in. Each layer is a single id column.

    Each layer sets one bit of a bitmask, so a single aggregation by id replaces a chain of joins.
    """
    tagged_ids = [
        ids.toDF("id").withColumn("seen", F.lit(1 << bit))
        for bit, ids in enumerate(layers.values())
    ]
    flags = [f"getbit(seen, {bit}) = 1 AS in_{name}" for bit, name in enumerate(layers)]
    return (
        reduce(DataFrame.union, tagged_ids)
        .filter(F.col("id") != UNKNOWN_ID)
        .groupBy("id")
        .agg(F.bit_or("seen").alias("seen"))
        .groupBy("seen")
        .count()
        .selectExpr(*flags, "count AS id_count")
    )


def find_stale_prices(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Return listings whose latest raw price differs from that of their best Silver row."""
    price = parsing.parse_price(payload_field(F.col("document"), parsing.PRICE_KEY))
    latest_prices = (
        with_partial_document(
            bronze.filter(F.col("id") != UNKNOWN_ID), [parsing.PRICE_KEY]
        )
        .withColumn("price", price)
        .filter("price > 0")
        .groupBy("id")
        .agg(F.expr("max(struct(ingested_at, kafka_offset, price)) AS latest"))
    )
    return (
        best_row_per_id(apply_quality_gate(silver), up_to="city")
        .join(latest_prices, "id")
        .filter("abs(latest.price - price) >= 1")
        .selectExpr(
            "id",
            "city",
            "price AS stored_price",
            "latest.price AS latest_price",
            "latest.price / price AS price_ratio",
            "latest.ingested_at AS latest_ingested_at",
        )
    )
