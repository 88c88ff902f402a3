"""Message templates and JSON serialization for recommender responses."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# User-facing messages. The notice is Indonesian for "Book not found in the data, try our
# recommendations based on the book ...".
FALLBACK_NOTICE = (
    "Buku tidak ditemukan di dalam data, coba rekomendasi kami berdasarkan buku '%s'"
)
BARE_NOTICE = "Buku tidak ditemukan di dalam data"
HEADING_LINE = "Recommendations for %s:"
NEIGHBOUR_LINE = "%d: %s, with distance of %.6f:"

_KEEP_NULLS = {"ignoreNullFields": "false"}


def format_fallback_notice(seed_title: Column) -> Column:
    """Format the title-not-found message, including the fallback title if there is one."""
    return F.when(seed_title.isNull(), BARE_NOTICE).otherwise(
        F.format_string(FALLBACK_NOTICE, seed_title)
    )


def format_recommendation_line(rank: Column, title: Column, distance: Column) -> Column:
    """Format one line of a recommendation list: the heading at rank 0, a neighbour otherwise."""
    return F.when(rank == 0, F.format_string(HEADING_LINE, title)).otherwise(
        F.format_string(NEIGHBOUR_LINE, rank, title, distance)
    )


def build_known_title_response(neighbours: Column) -> Column:
    """Build the JSON response for a known title from an array of its neighbours and their metadata."""
    return F.to_json(
        F.struct(_build_recommendation_structs(neighbours, "publisher", "distance")),
        _KEEP_NULLS,
    )


def build_fallback_response(seed_title: Column, neighbours: Column) -> Column:
    """Build the JSON response for an unknown title: a notice and the fallback title's neighbours."""
    return F.to_json(
        F.struct(
            format_fallback_notice(seed_title).alias("message"),
            _build_recommendation_structs(neighbours),
        ),
        _KEEP_NULLS,
    )


def _build_recommendation_structs(neighbours: Column, *extra_fields: str) -> Column:
    def build_struct(book: Column) -> Column:
        return F.struct(
            book["title"].alias("title"),
            book["author"].alias("author"),
            book["year_raw"].alias("year"),
            book["image_url_l"].alias("image_url"),
            *(book[name].alias(name) for name in extra_fields),
        )

    return F.transform(neighbours, build_struct).alias("recommendations")
