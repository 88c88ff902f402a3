"""Recommendations for readers about whose taste the model knows nothing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratinglens.defaults import NEIGHBOURS
from ratinglens.functions.ages import broad_band, is_plausible_age
from ratinglens.models.titles import TitleModel
from ratinglens.operators.ranking import rank_all
from ratinglens.operators.skew import skew_join
from ratinglens.operators.tallies import map_ratings_to_items
from ratinglens.sources.scratch import materialize


def cold_start_lists(
    model: TitleModel,
    books: DataFrame,
    readers: DataFrame,
    ratings: DataFrame,
    n: int = NEIGHBOURS,
) -> DataFrame:
    """Return ``user_id, age_band, rank, title`` for registered readers who have not scored any model title.

    Each gets the ``n`` model titles with the most readers in their age band, excluding titles they have
    already interacted with. Readers without a plausible age form a separate 'Unknown' band.
    """
    age = F.floor(F.max(F.when(is_plausible_age(F.col("age")), F.col("age"))))
    registered = readers.filter(F.col("user_id").isNotNull())
    age_bands = materialize(
        registered.groupBy("user_id").agg(broad_band(age, "Unknown").alias("age_band"))
    )
    scored_pairs = model.space.cells.select(
        "item_id", F.col("feature").alias("user_id")
    )
    reader_counts = (
        skew_join(scored_pairs, age_bands, "user_id")
        .groupBy("age_band", "item_id")
        .count()
    )
    rankings = rank_all(reader_counts, "age_band", [F.desc("count"), "item_id"])
    rankings = materialize(
        rankings.select("age_band", F.col("rank").alias("place"), "item_id")
    )

    cold_start_readers = materialize(
        age_bands.join(
            scored_pairs.select("user_id").distinct(), "user_id", "left_anti"
        )
    )
    interactions = materialize(
        map_ratings_to_items(books, ratings, model.titles).select("user_id", "item_id")
    )
    seen_items = skew_join(
        materialize(skew_join(interactions, cold_start_readers, "user_id")),
        rankings,
        ["age_band", "item_id"],
    )
    seen_ranks = materialize(
        seen_items.groupBy("user_id").agg(F.collect_set("place").alias("taken"))
    )
    # One extra rank per excluded title is always enough to fill the list.
    rank_limit = n + F.size(excluded_ranks := F.coalesce("taken", F.array()))
    max_rank = seen_ranks.agg(F.max(rank_limit)).first()[0] or n
    unseen_ranks = F.slice(
        F.array_except(F.sequence(F.lit(1).cast("bigint"), rank_limit), excluded_ranks),
        1,
        n,
    )
    candidate_ranks = cold_start_readers.join(seen_ranks, "user_id", "left").select(
        "user_id", "age_band", unseen_ranks.alias("free")
    )
    candidates = materialize(candidate_ranks).select(
        "user_id", "age_band", F.posexplode("free").alias("index", "place")
    )
    top_titles = materialize(
        model.with_titles(rankings.filter(F.col("place") <= max_rank))
    )
    rank = (F.col("index") + 1).alias("rank")
    return skew_join(candidates, top_titles, ["age_band", "place"]).select(
        "user_id", "age_band", rank, "title"
    )
