"""Extract a page's article using tag-path ratios (Wu et al., CIKM 2013).

The blocks of an article share a few root-to-leaf tag paths, and those paths contain long, punctuated
text. A path's totals are smoothed with those of its neighbours in the tree, so that a short heading
or list is scored with its article. The totals and their per-block ratios are combined into one score,
and paths that score close enough to the page's maximum are classified as content. Pages are processed
independently, so no shuffle is needed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratinglens.llm.documents import bind, apply_text_udf
from ratinglens.llm.html_blocks import PAGE_TYPE, parse_page

THRESHOLD = 0.5

# Smoothing weight of a path's own totals; the remaining weight goes to its neighbourhood.
_SELF_WEIGHT = 0.1

# Score multiplier for paths inside the headline's article or an element marked as the main content.
_DECLARED_WEIGHT = 10.0


def extract_articles(pages_df: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Return ``page_id, url, text`` for every ``page_id, url, html`` row, including duplicates and null ids.

    The text contains the content blocks of the whole page, in page order, one per line. Character
    references are decoded, and whitespace within a block is collapsed to one space. A ``<br>`` ends a block.
    Scripts, styles, forms and hidden text are excluded, as are elements marked as a menu, header, footer,
    sidebar, notice, advert or comment, and lists of comments or teasers next to the main article. A form or
    marked element that contains the headline and most prose is treated as a wrapper and kept. The text is
    empty if the page is null or no content remains. ``threshold`` is the fraction of the highest path score
    that content must reach, so tied paths are kept or dropped together.
    """
    parsed_df = pages_df.select(
        "page_id", "url", apply_text_udf(parse_page, PAGE_TYPE, "html").alias("page")
    )
    blocks = bind(
        F.transform("page.paths", _score_path),
        lambda scores: _select_content_blocks(scores, threshold),
    )
    return parsed_df.select(
        "page_id", "url", F.array_join(blocks["text"], "\n").alias("text")
    )


def _select_content_blocks(scores: Column, threshold: float) -> Column:
    def filter_blocks(cutoff: Column) -> Column:
        return F.filter(
            "page.blocks",
            lambda block: (scores[block["path"]] >= cutoff)
            & (scores[block["path"]] > 0),
        )

    return bind(threshold * F.array_max(scores), filter_blocks)


def _score_path(path: Column) -> Column:
    """Score a path by the geometric mean of its smoothed text and punctuation totals and their per-block ratios.

    Link-heavy paths score 0.
    """
    blocks, chars, marks = (
        _SELF_WEIGHT * path["own"][metric] + (1 - _SELF_WEIGHT) * path["near"][metric]
        for metric in ("blocks", "chars", "marks")
    )
    base_score = F.pow(
        chars * (chars / blocks) * (1 + marks) * (1 + marks / blocks), 0.25
    )
    weight = F.when(path["link_chars"] > 2 * path["own"]["chars"], 0.0).when(
        path["in_article"], _DECLARED_WEIGHT
    )
    return weight.otherwise(1.0) * base_score
