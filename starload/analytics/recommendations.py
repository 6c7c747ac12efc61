"""Recommend models that a dealer has not sold yet."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, row_number

from starload.functions.sales import model_category
from starload.operators.frames import union_all
from starload.operators.joins import lookup_join
from starload.operators.ordering import number_rows, top_per_group
from starload.scratch import checkpoint, materialise

# Weight of the market-wide prior, as a pseudo-count of sales added to each dealer's history.
_MARKET_WEIGHT = 1.0


def recommend_models(sales: DataFrame, k: int = 5) -> DataFrame:
    """Return the top `k` recommendations per dealer, excluding models it has already sold.

    Dealers that carry the same category are treated as peers. A model's `score` is its category's
    share of the dealer's sales, multiplied by the model's share of that category across all
    dealers. Scores are smoothed with overall market share, so that a dealer with little history
    still gets `k` recommendations.

    This avoids a cross join of dealers and models. If a dealer has sold n models in a ranking,
    its top `k` unsold models are among the first n + k, so only those are scored.
    """
    dealer_models = checkpoint(
        sales.filter(
            "dealer_id IS NOT NULL AND model_id IS NOT NULL AND units_sold > 0"
        )
        .groupBy("dealer_id", "model_id", model_category().alias("category"))
        .agg(count("*").alias("rows"))
    )
    models = materialise(_rank_models(dealer_models))
    history_aggs = (F.sum("rows").alias("own_rows"), count("*").alias("own_models"))
    dealers = dealer_models.groupBy("dealer_id").agg(*history_aggs)

    dealer_categories = dealer_models.groupBy("dealer_id", "category").agg(
        *history_aggs
    )
    category_candidates = lookup_join(
        dealer_categories.withColumn("category_rank", _explode_candidate_ranks(k)),
        models,
        ["category", "category_rank"],
        "inner",
    ).withColumn(
        "weight", expr(f"own_rows * category_share + {_MARKET_WEIGHT} * market_share")
    )
    market_candidates = lookup_join(
        dealers.withColumn("market_rank", _explode_candidate_ranks(k)),
        models,
        ["market_rank"],
        "inner",
    ).withColumn("weight", expr(f"{_MARKET_WEIGHT} * market_share"))

    candidates = (
        union_all([category_candidates, market_candidates])
        .groupBy("dealer_id", "model_id")
        .agg(F.max("weight").alias("weight"))
        .join(dealer_models, ["dealer_id", "model_id"], "anti")
    )
    top_k = top_per_group(candidates, ["dealer_id"], [desc("weight"), "model_id"], k)
    return top_k.join(dealers, "dealer_id").selectExpr(
        "dealer_id",
        "place",
        "model_id",
        f"weight / (own_rows + {_MARKET_WEIGHT}) AS score",
    )


def _rank_models(dealer_models: DataFrame) -> DataFrame:
    """Compute each model's sales share and rank, both within its category and overall."""
    total = dealer_models.agg(F.sum("rows")).first()[0] or 1
    order_by = [desc("rows"), "model_id"]
    category_window = Window.partitionBy("category")
    models = dealer_models.groupBy("model_id", "category").agg(
        F.sum("rows").alias("rows")
    )
    return number_rows(models, order_by, "market_rank").withColumns(
        {
            "market_share": col("rows") / total,
            "category_share": col("rows") / F.sum("rows").over(category_window),
            "category_rank": row_number()
            .over(category_window.orderBy(*order_by))
            .cast("long"),
        }
    )


def _explode_candidate_ranks(k: int) -> Column:
    return expr(f"explode(sequence(1L, own_models + {k}))")
