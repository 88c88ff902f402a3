"""Allow and block URLs using rules on host suffixes and path prefixes.

To avoid a cross join with the rules, each URL is expanded into the few lookup expressions that a rule
could match, and these are equi-joined to the rules on a short hash prefix. The prefixes can still be
broadcast when the rule list itself is far too large, so nearly all expressions are filtered out
before any shuffle. The remaining candidates are verified against the full digest.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratinglens.llm.documents import bind, salted_shuffle_join
from ratinglens.operators.skew import skew_join
from ratinglens.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, prefix_digits: int = 8
) -> DataFrame:
    """Return ``page_id, host, path, rule, verdict`` for every ``page_id, url`` row, including duplicates.

    ``rules`` has ``host, path, verdict``. A rule matches its host and all subdomains if its path is a
    prefix of the URL's path. The longest rule takes precedence, then the one with the longer host, then
    a block. If no rule matches, ``rule`` is null and the verdict is ``default``.

    The host runs from the first ``://`` to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased, and
    the path from there to ``?``, ``#`` or the end. Both are empty for a URL that is null or lacks
    ``://``. A rule without a path covers its whole host. One without a host, or with a verdict other
    than allow or block, is ignored. ``prefix_digits`` is the length of the hash prefix in hex digits,
    at most 15; it never changes the result.
    """
    rules = materialize(_hash_rules(rules))
    hash_prefixes = materialize(rules.select(_hash_prefix(prefix_digits)).distinct())
    parsed_urls = pages.select(
        "page_id",
        _ascii_lower(_extract_url_part(1)).alias("host"),
        _extract_url_part(2).alias("path"),
    )
    lookup_hashes = _explode_lookup_hashes(parsed_urls, rules).select(
        "*", _hash_prefix(prefix_digits)
    )
    matches = skew_join(
        skew_join(lookup_hashes, hash_prefixes, "hash_prefix", "left_semi"),
        rules,
        "digest",
    )
    precedence = F.struct(
        F.length("rule").alias("length"),
        "host_length",
        F.col("verdict") == BLOCK,
        "rule",
        "verdict",
    )
    # Pages are joined back ungrouped, so an address shared by a third of them is salted like any hot key.
    address = F.struct("host", "path").alias("address")
    best_matches = matches.groupBy(address).agg(F.max(precedence).alias("winner"))
    classified = salted_shuffle_join(
        parsed_urls.select("page_id", address), best_matches, "address", "left"
    )
    verdict = F.coalesce("winner.verdict", F.lit(default))
    return classified.select(
        "page_id", "address.*", "winner.rule", verdict.alias("verdict")
    )


def _extract_url_part(group: int) -> Column:
    return F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_AND_PATH, group)


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _hash_url(host: Column, path: Column) -> Column:
    """Hash the host and path with SHA-256. The separator occurs in neither part, so the input is unambiguous."""
    return F.sha2(F.concat(host, F.lit("?"), path), 256).alias("digest")


def _hash_prefix(digits: int) -> Column:
    return (
        F.conv(F.substring("digest", 1, digits), 16, 10)
        .cast("bigint")
        .alias("hash_prefix")
    )


def _hash_rules(rules: DataFrame) -> DataFrame:
    host = _ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    valid_rules = rules.filter(
        (F.col("host") != "") & F.col("verdict").isin(ALLOW, BLOCK)
    )
    return valid_rules.select(
        _hash_url(host, path),
        F.concat(host, path).alias("rule"),
        "verdict",
        F.length(host).alias("host_length"),
        F.size(F.split(host, r"\.")).alias("n_labels"),
        F.length(path).alias("path_length"),
    ).distinct()


def _explode_lookup_hashes(parsed_urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Explode each URL into one ``digest`` row per host suffix and path prefix of a size used by some rule.

    The fan-out is bounded by the distinct label counts and path lengths, regardless of the number of rules.
    """
    sizes = rules.agg(F.collect_set("n_labels"), F.collect_set("path_length")).first()
    label_counts, path_lengths = (
        F.lit(sorted(values)).cast("array<int>") for values in sizes
    )

    def explode_sizes(candidates: Column, max_size: Column) -> Column:
        return F.explode(
            bind(
                max_size, lambda limit: F.filter(candidates, lambda size: size <= limit)
            )
        )

    suffixes = parsed_urls.select(
        "*",
        explode_sizes(label_counts, F.size(F.split("host", r"\."))).alias("n_labels"),
    )
    prefixes = suffixes.select(
        "*", explode_sizes(path_lengths, F.length("path")).alias("path_length")
    )
    return prefixes.select(
        *parsed_urls.columns,
        _hash_url(
            F.expr("substring_index(host, '.', -n_labels)"),
            F.left("path", "path_length"),
        )
    )
