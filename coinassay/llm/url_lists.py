"""Point-in-time filtering of crawled pages against URL blocklists and allowlists.

Each page is matched against the lists as of its fetch time. A list is a history of dated entries.
An entry's `pattern` is either a domain, which also matches its subdomains, or a domain with a path,
which matches everything under that path. Scheme, user, port, query, fragment and host case are
ignored. Only built-in Spark functions are used.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinassay.operators.skew import join_salted
from coinassay.sources.scratch import stage_to_scratch

BROADCAST_THRESHOLD_BYTES = 32 << 20

# Entry actions in ascending precedence, which breaks ties on the same pattern and date.
ACTIONS = ("remove", "allow", "block")

_SCHEME_AND_USER_REGEX = r"^\s*(?:(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//)?(?:[^/?#]*@)?"
_URL_REGEX = _SCHEME_AND_USER_REGEX + r"(\[[^\]/]*\]|[^/?#:\s]*)[^/?#]*([^?#\s]*)"
_ROW_BYTES = 64


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Build the validity intervals of each `pattern`, with their `action` and `category`.

    Entries have `pattern`, `action`, `category`, `listed_on` and `expires_on`. An interval runs
    from `valid_from` (inclusive) to `valid_to` (exclusive), which is the earlier of the pattern's
    next entry date and the expiry date, or null if there is neither. Entries without a host, a date
    or one of the `ACTIONS` are ignored. Entries are deduplicated to at most one row per pattern and
    day, with ties broken by action precedence, then latest expiry, then category.
    """
    labels, segments = _split_url(F.col("pattern"))
    expiry = F.col("expires_on").cast("date")
    normalized = entries.select(
        _build_pattern(labels, segments).alias("pattern"),
        F.size(labels).alias("labels"),
        F.size(segments).alias("segments"),
        F.col("listed_on").cast("date").alias("valid_from"),
        F.struct(
            F.array_position(F.lit(list(ACTIONS)), F.col("action")).alias("force"),
            expiry.isNull().alias("lasting"),
            expiry.alias("expires_on"),
            "category",
            "action",
        ).alias("entry"),
    )
    is_valid = (
        (F.col("labels") > 0)
        & F.col("valid_from").isNotNull()
        & (F.col("entry.force") > 0)
    )
    deduplicated = (
        normalized.filter(is_valid).groupBy(
            "pattern", "labels", "segments", "valid_from"
        )
    ).agg(F.max("entry").alias("entry"))
    next_valid_from = F.lead("valid_from").over(
        Window.partitionBy("pattern").orderBy("valid_from")
    )
    intervals = deduplicated.select(
        "pattern",
        "entry.action",
        "entry.category",
        "valid_from",
        F.least(next_valid_from, "entry.expires_on").alias("valid_to"),
        "labels",
        "segments",
    )
    return intervals.filter(
        (F.col("action") != "remove") & _is_active_on(F.col("valid_from"))
    )


def match_captures_to_entries(
    captures: DataFrame,
    entries: DataFrame,
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Match each distinct (`page_id`, `url`, `fetched_at`) to the entry active at fetch time.

    If several active patterns match, the one with the longest host, then the longest path, wins.
    `verdict` is its action, `unlisted` if none matches, or `invalid` if the URL has no host or the
    timestamp is null. `blocked` is true when the verdict is `block`. `pattern`, `category`,
    `valid_from` and `valid_to` come from the matched entry. Duplicate captures produce one row.
    `fetched_at` must be in the same time zone as the list's dates.

    A list with an estimated size of at most `broadcast_bytes` is broadcast. A larger one uses a
    salted join, so that a skewed host's captures are spread across all tasks.
    """
    intervals = stage_to_scratch(build_validity_intervals(entries), "list-intervals")
    size_bytes = F.sum(
        F.octet_length(F.concat_ws("", "pattern", "category")) + _ROW_BYTES
    )
    size_bytes, max_labels, max_segments = intervals.agg(
        size_bytes, F.max("labels"), F.max("segments")
    ).first()

    capture_key = ["page_id", "url", "fetched_at"]
    labels, segments = _split_url(F.col("url"))
    parsed = captures.select(*capture_key, labels.alias("host"), segments.alias("path"))
    max_depths = max_labels or 1, max_segments or 0
    patterns = _candidate_patterns(F.col("host"), F.col("path"), *max_depths)
    candidates = parsed.select(*capture_key, F.explode_outer(patterns).alias("pattern"))
    if (size_bytes or 0) <= broadcast_bytes:
        matches = candidates.join(F.broadcast(intervals), "pattern")
    else:
        matches = join_salted(candidates, intervals, "pattern", F.struct(*capture_key))

    entry = F.struct(
        "labels", "segments", *intervals.drop("labels", "segments").columns
    )
    active_matches = matches.filter(_is_active_on(F.col("fetched_at").cast("date")))
    best_matches = (
        active_matches.select(*capture_key, entry.alias("entry"))
        .unionByName(captures.select(*capture_key), allowMissingColumns=True)
        .groupBy(*capture_key)
        .agg(F.max("entry").alias("entry"))
    )
    is_valid = (F.size(labels) > 0) & F.col("fetched_at").isNotNull()
    verdict = F.when(is_valid, F.coalesce("entry.action", F.lit("unlisted"))).otherwise(
        "invalid"
    )
    return best_matches.select(
        *capture_key,
        (verdict == "block").alias("blocked"),
        verdict.alias("verdict"),
        "entry.pattern",
        "entry.category",
        "entry.valid_from",
        "entry.valid_to",
    )


def _is_active_on(day: Column) -> Column:
    valid_to = F.col("valid_to")
    return (F.col("valid_from") <= day) & (valid_to.isNull() | (day < valid_to))


def _split_url(url: Column) -> tuple[Column, Column]:
    """Split a URL into its non-empty host labels and path segments."""
    host = F.lower(F.regexp_extract(url, _URL_REGEX, 1))
    path = F.regexp_extract(url, _URL_REGEX, 2)
    return F.array_remove(F.split(host, r"\."), ""), F.array_remove(
        F.split(path, "/"), ""
    )


def _build_pattern(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.array_join(labels, "."), segments)


def _candidate_patterns(
    labels: Column, segments: Column, max_labels: int, max_segments: int
) -> Column:
    """Return every combination of host suffix and path prefix, up to the given maximum depths."""
    suffix_lengths = F.sequence(F.lit(1), F.least(F.size(labels), F.lit(max_labels)))
    prefix_lengths = F.sequence(
        F.lit(0), F.least(F.size(segments), F.lit(max_segments))
    )

    def build_suffix_patterns(suffix_length: Column) -> Column:
        domain = F.slice(labels, -suffix_length, suffix_length)
        return F.transform(
            prefix_lengths,
            lambda depth: _build_pattern(domain, F.slice(segments, 1, depth)),
        )

    return F.when(
        F.size(labels) > 0,
        F.flatten(F.transform(suffix_lengths, build_suffix_patterns)),
    )
