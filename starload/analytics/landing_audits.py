"""Data quality checks on sales in the landing layer, before they are loaded downstream."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, inline, when

from starload.functions.sales import TOKEN_PATTERN
from starload.model import DIMENSIONS, MAX_DATE_TOKEN
from starload.operators.frames import stack
from starload.warehouse.quality import clean_sales, validation_rules


def audit_delivery_quality(landing: DataFrame) -> DataFrame:
    """Count the rows that fail each validation rule, per delivery."""
    failure_conditions = validation_rules()
    per_delivery = (
        clean_sales(landing)
        .groupBy("delivery_no")
        .agg(
            count("*").alias("total_rows"),
            *(count_if(failure_conditions[r]).alias(r) for r in failure_conditions),
        )
    )
    per_rule = per_delivery.unpivot(
        ["delivery_no", "total_rows"],
        list(failure_conditions),
        "rule_name",
        "failed_rows",
    )
    failed_share = expr("failed_rows / total_rows AS failed_share")
    return per_rule.select(
        "delivery_no", "rule_name", "total_rows", "failed_rows", failed_share
    )


def find_malformed_tokens(landing: DataFrame, watermark: str) -> DataFrame:
    """Find date tokens other than 'DT' plus five digits, and their effect on a load from `watermark`.

    The effect is 'skipped', 'loaded' or 'blocks_mark'. A 'blocks_mark' token sorts above every
    valid token, so once it becomes the watermark, no valid row is ever loaded again.
    """
    token = col("date_id")
    effect = when(token <= watermark, "skipped").when(
        token > MAX_DATE_TOKEN, "blocks_mark"
    )
    return (
        landing.filter(~token.rlike(TOKEN_PATTERN))
        .groupBy(token)
        .agg(
            count("*").alias("sale_rows"), F.min("delivery_no").alias("first_delivery")
        )
        .withColumn("effect", effect.otherwise("loaded"))
    )


def find_skewed_ids(sales: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find ids that appear in at least `min_share` of the rows and would skew a join.

    Uses top-k sketches in a single pass. The count error is below a tenth of `min_share`, so no
    qualifying id is missed, and no id below half of `min_share` is reported.
    """
    cutoff = 0.75 * min_share
    sketch_args = f"{math.ceil(2 / min_share)}, {math.ceil(40 / min_share)}"
    top_k_exprs = {
        dimension.name: [
            expr(f"approx_top_k({dimension.natural_key}, {sketch_args}) AS ids")
        ]
        for dimension in DIMENSIONS
    }
    return (
        sales.agg(count("*").alias("total"), stack("dimension", top_k_exprs))
        .select(
            "total", "dimension", inline("ids").alias("member_id", "estimated_rows")
        )
        .filter(f"member_id IS NOT NULL AND estimated_rows >= {cutoff} * total")
        .drop("total")
    )
