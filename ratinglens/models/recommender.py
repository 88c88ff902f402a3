"""Serve recommendations for tables of requests from a single model."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglens.defaults import NEIGHBOURS, SEED
from ratinglens.functions.draws import draw
from ratinglens.functions.responses import (
    format_fallback_notice,
    build_fallback_response,
    build_known_title_response,
)
from ratinglens.models.titles import TitleModel
from ratinglens.operators.skew import skew_join
from ratinglens.sources.schemas import DETAIL_COLUMNS
from ratinglens.sources.scratch import materialize
from ratinglens.sources.store import Store


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Return the distinct ``request_id, title`` rows of a request log."""
    return requests.select("request_id", "title").distinct()


def _cluster_by_response(requests: DataFrame, *response_keys: str) -> DataFrame:
    """Sort requests by ``response_keys`` within partitions and materialize them while the rows are still narrow.

    Repeated responses then compress well regardless of cardinality, and hot key detection does not
    shuffle the requests again. A streaming DataFrame is returned unchanged.
    """
    return (
        requests
        if requests.isStreaming
        else materialize(requests.sortWithinPartitions(*response_keys, "request_id"))
    )


def build_neighbour_lists(
    model: TitleModel, k: int = NEIGHBOURS, queries: DataFrame | None = None
) -> DataFrame:
    """Return ``seed_id, seed_title, neighbours`` for ``queries``, or for all model titles by default.

    ``neighbours`` is an array of rank, title, details and distance, sorted nearest first.
    """
    details = model.details.select("item_id", "title", *DETAIL_COLUMNS)
    enriched = skew_join(
        model.space.nearest(k, queries), details, "item_id", size_like=model.catalogue
    )
    entries = F.collect_list(F.struct("rank", "title", *DETAIL_COLUMNS, "distance"))
    neighbour_lists = enriched.groupBy(F.col("query_id").alias("seed_id")).agg(
        F.sort_array(entries).alias("neighbours")
    )
    seeds = model.titles if queries is None else queries
    seeds = seeds.select(
        F.col("item_id").alias("seed_id"), F.col("title").alias("seed_title")
    )
    joined = seeds.join(neighbour_lists, "seed_id", "left")
    return materialize(
        joined.withColumn("neighbours", F.coalesce("neighbours", F.array()))
    )


def recommend(model: TitleModel, requests: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """Return one row per request and neighbour, dropping requests for titles outside the model.

    Neighbours are computed once per title, regardless of how often it is requested.
    """
    requested_titles = materialize(model.named(requests))
    seeds = requested_titles.select("title", F.col("item_id").alias("seed_id"))
    matched_requests = (
        skew_join(requests.select("request_id", "title"), seeds, "title")
        .drop("title")
        .distinct()
    )
    joined = skew_join(
        _cluster_by_response(matched_requests, "seed_id"),
        build_neighbour_lists(model, k, requested_titles),
        "seed_id",
    )
    return joined.select(
        "request_id", F.col("seed_title").alias("query_title"), F.inline("neighbours")
    )


@dataclass(frozen=True)
class FallbackTitles:
    """The ``title, seed_id`` of all ``size`` model titles, sampled by request id as fallbacks for unknown titles."""

    titles: DataFrame
    size: int
    seed: int = SEED

    def fill(self, requests: DataFrame) -> DataFrame:
        """Return ``request_id, query_title, is_fallback, seed_id``, replacing each null ``seed_id`` with a fallback."""
        return requests.select(
            "request_id",
            F.col("title").alias("query_title"),
            F.col("seed_id").isNull().alias("is_fallback"),
            F.coalesce(
                "seed_id", draw(max(self.size, 1), self.seed, "request_id")
            ).alias("seed_id"),
        )

    def assign(self, requests: DataFrame) -> DataFrame:
        """Look up the ``seed_id`` of each ``request_id, title`` row, then apply :meth:`fill`."""
        return self.fill(skew_join(requests, self.titles, "title", "left"))

    def notices(self, requests: DataFrame) -> DataFrame:
        """Return ``request_id, query_title, seed_title, message`` for requests with unknown titles."""
        fallback_requests = self.assign(requests).filter("is_fallback")
        joined = skew_join(
            fallback_requests,
            self.titles.withColumnRenamed("title", "seed_title"),
            "seed_id",
        )
        message = format_fallback_notice(F.col("seed_title")).alias("message")
        return joined.select("request_id", "query_title", "seed_title", message)


@dataclass(frozen=True)
class Recommender:
    """Serves requests from the precomputed neighbour lists of all ``size`` model titles.

    A request for a title outside the model gets the list of a fallback title sampled by request id.
    Requests are distinct rows of ``request_id, title``, in a batch or streaming DataFrame.
    """

    lists: DataFrame
    size: int
    seed: int = SEED

    @classmethod
    def of(
        cls, model: TitleModel, k: int = NEIGHBOURS, seed: int = SEED
    ) -> "Recommender":
        """Build a recommender by computing the neighbours of every model title."""
        return cls(build_neighbour_lists(model, k), model.space.size, seed)

    @classmethod
    def load(cls, spark: SparkSession, path: str, seed: int = SEED) -> "Recommender":
        """Load the neighbour lists written by :meth:`save`."""
        neighbour_lists = Store(spark, path).read("lists")
        return cls(neighbour_lists, neighbour_lists.count(), seed)

    def save(self, path: str) -> "Recommender":
        """Save the neighbour lists and return a recommender backed by the saved copy."""
        return Recommender(
            Store(self.lists.sparkSession, path).publish("lists", self.lists),
            self.size,
            self.seed,
        )

    @property
    def stand_ins(self) -> FallbackTitles:
        """The fallback candidates: all titles that have a neighbour list."""
        return FallbackTitles(
            self.lists.select(F.col("seed_title").alias("title"), "seed_id"),
            self.size,
            self.seed,
        )

    def answer(self, requests: DataFrame) -> DataFrame:
        """Return ``request_id, query_title, is_fallback`` and the neighbour list columns for each request."""
        assigned_requests = _cluster_by_response(
            self.stand_ins.assign(requests), "seed_id", "is_fallback"
        )
        return skew_join(assigned_requests, self.lists, "seed_id", "left").drop(
            "seed_id"
        )

    def fallbacks(self, requests: DataFrame) -> DataFrame:
        """Return ``request_id, query_title, seed_title, message, neighbours`` for requests with unknown titles."""
        fallback_requests = _cluster_by_response(
            self.stand_ins.assign(requests).filter("is_fallback"), "seed_id"
        )
        joined = skew_join(fallback_requests, self.lists, "seed_id")
        message = format_fallback_notice(F.col("seed_title")).alias("message")
        return joined.select(
            "request_id", "query_title", "seed_title", message, "neighbours"
        )

    def responses(self, requests: DataFrame, parsed: bool = False) -> DataFrame:
        """Return ``request_id, is_fallback, seed_title, n_recommendations`` and the JSON ``response``.

        The known-title and fallback responses are rendered once per title, not once per request. They
        are strings, or variants if ``parsed``.
        """
        seed_title = F.col("seed_title")
        neighbours = F.col("neighbours")
        rendered = self.lists.select(
            "seed_id",
            seed_title,
            F.size(neighbours).alias("n_recommendations"),
            build_known_title_response(neighbours).alias("if_known"),
            build_fallback_response(seed_title, neighbours).alias("if_unknown"),
        )
        empty_neighbours = F.array().cast(self.lists.schema["neighbours"].dataType)
        convert = F.parse_json if parsed else F.lit
        empty_model_response = convert(
            build_fallback_response(F.lit(None).cast("string"), empty_neighbours)
        )
        response = F.when(
            F.col("is_fallback"), F.coalesce("if_unknown", empty_model_response)
        ).otherwise(F.col("if_known"))
        title_responses = materialize(rendered).withColumns(
            {name: convert(F.col(name)) for name in ("if_known", "if_unknown")}
        )
        return (
            Recommender(title_responses, self.size, self.seed)
            .answer(requests)
            .fillna(0, ["n_recommendations"])
            .select(
                "request_id",
                "is_fallback",
                "seed_title",
                "n_recommendations",
                response.alias("response"),
            )
        )
