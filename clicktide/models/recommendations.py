"""Per-user product page recommendations.

A visit is modeled as choosing a category by user affinity, then a product by its popularity within
that category. Affinity is the user's count of viewed products per category, smoothed toward the
site-wide distribution. All users therefore share the same order within a category, and a user's
best unseen pages are guaranteed to be near the top of their categories' rankings or the overall
ranking. Only those candidates are scored, so cost scales with visits, not users times products.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.functions.times import to_epoch_day
from clicktide.functions.web import is_product_page
from clicktide.models.learning import ModelResult
from clicktide.operators.ranking import add_row_numbers, top_n_per_group
from clicktide.operators.skew import salted_join
from clicktide.operators.tallies import filter_user_events, filter_day_range
from clicktide.runtime import materialize

# Key for the ranking across all products. Category names are never empty, so it cannot collide.
_OVERALL_RANKING_KEY = ""
_RANKS_PER_CHUNK = 10_000


def recommend_products(
    events: DataFrame,
    cutoff: date,
    top_n: int = 10,
    horizon: int = 7,
    smoothing: float = 1.0,
) -> ModelResult:
    """Recommend ``top_n`` unseen pages to each user who viewed a product before ``cutoff``.

    Output columns are (user_id, rank, url). ``smoothing`` is the weight of the site-wide prior, as
    a pseudocount of viewed products. A user counts as a hit if they visit a recommended page in the
    ``horizon`` days starting at the cutoff.
    """
    cutoff_day = to_epoch_day(cutoff)
    visits = filter_user_events(events).filter(is_product_page(F.col("page_url")))
    user_item_cols = ["user_id", F.col("page_url").alias("url")]
    interactions = materialize(
        visits.filter(F.col("day_no") < cutoff_day).select(*user_item_cols).distinct()
    )

    is_overall = F.col("chart") == _OVERALL_RANKING_KEY
    user_affinity = F.when(is_overall, 0).otherwise(
        F.col("seen") / F.col("chart_users")
    )
    score = F.col("users") * (user_affinity + smoothing / max(interactions.count(), 1))
    candidates = (
        salted_join(
            _generate_candidate_ranks(interactions, top_n),
            _rank_by_popularity(interactions),
            ["chart", "place"],
            "user_id",
        )
        .groupBy("user_id", "url")
        .agg(F.max(score).alias("score"))
        .join(interactions, ["user_id", "url"], "left_anti")
    )
    top_candidates = top_n_per_group(
        candidates, ["user_id"], [F.desc("score"), "url"], top_n
    )
    recommendations = materialize(top_candidates.select("user_id", "rank", "url"))

    holdout = (
        filter_day_range(visits, cutoff_day, cutoff_day + horizon - 1)
        .select(*user_item_cols)
        .distinct()
    )
    hits = (
        recommendations.join(holdout, ["user_id", "url"])
        .select("user_id")
        .distinct()
        .count()
    )
    return ModelResult(
        recommendations,
        {"users": recommendations.filter(F.col("rank") == 1).count(), "hits": hits},
    )


def _explode_ranking_keys(pages: DataFrame) -> DataFrame:
    category = F.split("url", "/")[2]
    return pages.withColumn(
        "chart", F.explode(F.array(category, F.lit(_OVERALL_RANKING_KEY)))
    )


def _rank_by_popularity(interactions: DataFrame) -> DataFrame:
    """Rank pages by user count, within their category and overall, into the ``place`` column."""
    page_counts = _explode_ranking_keys(
        interactions.groupBy("url").agg(F.count("*").alias("users"))
    )
    ranked = add_row_numbers(page_counts, ["chart"], [F.desc("users"), "url"], "place")
    totals = page_counts.groupBy("chart").agg(F.sum("users").alias("chart_users"))
    return salted_join(ranked, totals, ["chart"], spread_by="url")


def _generate_candidate_ranks(interactions: DataFrame, top_n: int) -> DataFrame:
    """Generate enough top ranks per user and ranking key to cover ``top_n`` unseen pages."""
    max_rank = F.col("seen") + top_n
    chunk_start = F.col("first_place")
    chunk_size = F.lit(_RANKS_PER_CHUNK)
    return (
        _explode_ranking_keys(interactions)
        .groupBy("user_id", "chart")
        .agg(F.count("*").alias("seen"))
        # A shared ID may have viewed most of the catalog, so explode ranks in chunks to limit skew.
        .withColumn(
            "first_place", F.explode(F.sequence(F.lit(1), max_rank, chunk_size))
        )
        .repartition("user_id", "chart", "first_place")
        .withColumn(
            "place",
            F.explode(
                F.sequence(chunk_start, F.least(chunk_start + chunk_size - 1, max_rank))
            ),
        )
        .drop("first_place")
    )
