"""Allow or block pages by host and path rules, using an equi-join on hash prefixes.

Each URL is expanded into lookup expressions (host suffix plus path prefix) that could match a rule.
The first four bytes of each SHA-256 digest are the join key, and the full digest confirms a match.
This avoids a cross join, so cost scales with the sum of URLs and rules rather than their product.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    inline,
    left,
    length,
    lit,
    raise_error,
    regexp_extract,
    regexp_replace,
    sha2,
    size,
    split,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from tillwatch.frames import collect_bounded
from tillwatch.llm.columns import (
    ascii_lower,
    left_join_as_struct,
    evaluate_once,
    unique_column_name,
)
from tillwatch.operators.skew import lookup_join
from tillwatch.sources.folders import materialize

ALLOW, BLOCK = "allow", "block"
MAX_RULE_SHAPES = 10_000

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_HOST_STRIP_PATTERN = r"^.*@|\.?(:[0-9]*)?\z"


def extract_host(url: Column, bare: bool = False) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` up to `/`, `?` or `#`.

    Returns an empty string if there is none. `bare` strips the user info, port and trailing dot.
    """
    host = ascii_lower(
        regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 1)
    )
    return regexp_replace(host, _HOST_STRIP_PATTERN, "") if bare else host


def extract_path(url: Column) -> Column:
    """Extract the URL path without its query or fragment, or an empty string if there is none."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 2)


def _with_digest(df: DataFrame, prefix_bytes: int) -> DataFrame:
    # `?` is a safe separator because it cannot appear in a URL's host or path.
    digest = unhex(sha2(concat_ws("?", "host", "path"), 256))
    hashed_df = df.withColumn("digest", digest)
    return hashed_df.withColumn("hash_prefix", substring("digest", 1, prefix_bytes))


def _validate_rules(rules_df: DataFrame) -> DataFrame:
    verdict = when(col("verdict").isin(ALLOW, BLOCK), col("verdict")).otherwise(
        raise_error(concat(lit("a rule must allow or block, not "), "verdict"))
    )
    return rules_df.filter("host != '' AND verdict IS NOT NULL").select(
        ascii_lower(col("host")).alias("host"),
        coalesce("path", lit("")).alias("path"),
        verdict.alias("verdict"),
    )


def _build_lookup_expressions(urls_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Truncate each URL to every applicable rule shape (host label count and path length)."""
    shapes_df = rules_df.select(
        size(split("host", r"\.", -1)), length("path")
    ).distinct()
    shapes = collect_bounded(shapes_df, MAX_RULE_SHAPES, "shapes of rules")
    counts, lengths = (
        lit([row[i] for row in shapes]).cast("array<int>") for i in (0, 1)
    )

    def expand_url(labels: Column) -> Column:
        def build_expression(n_labels: Column, path_length: Column) -> Column:
            fits_shape = (n_labels <= size(labels)) & (path_length <= length("path"))
            suffix = array_join(F.slice(labels, -n_labels, n_labels), ".").alias("host")
            return when(
                fits_shape, struct(suffix, left("path", path_length).alias("path"))
            )

        return array_compact(zip_with(counts, lengths, build_expression))

    return urls_df.select(
        "key", inline(evaluate_once(split("host", r"\.", -1), expand_url))
    )


def apply_url_rules(
    pages_df: DataFrame,
    rules_df: DataFrame,
    default: str = ALLOW,
    bare_hosts: bool = False,
    prefix_bytes: int = 4,
) -> DataFrame:
    """Add `host`, `path`, the best matching `rule` and its `verdict` to pages (`page_id`, `url`).

    A rule (`host`, `path`, `verdict`) matches URLs on its host or any subdomain by path prefix.
    The longest rule takes precedence; ties go to the longer host, then to a blocking rule. URLs
    that are unmatched, null or missing `://` get a null rule and the `default` verdict.

    Each row is evaluated on its own URL, even with duplicate or null ids. Rules without a host or
    verdict are ignored, and rules without a path match all paths. Output columns overwrite input
    columns of the same name. Empty input yields empty output, and with no rules every page gets
    the `default` verdict.
    """
    rules_df = materialize(_validate_rules(rules_df))
    rule_text = concat("host", "path")
    precedence = struct(
        length(rule_text).alias("length"),
        length("host").alias("host_length"),
        (col("verdict") == BLOCK).alias("blocks"),
        rule_text.alias("rule"),
        "verdict",
        "digest",
    )
    index_df = materialize(
        _with_digest(rules_df, prefix_bytes)
        .groupBy("hash_prefix")
        .agg(collect_set(precedence).alias("candidates"))
    )

    join_key = struct("page_id", xxhash64("url").alias("version"))
    parts = {
        "host": extract_host(col("url"), bare_hosts),
        "path": extract_path(col("url")),
    }
    urls_df = pages_df.select(
        join_key.alias("key"), *(part.alias(name) for name, part in parts.items())
    )
    digest_matches = F.filter(
        "candidates", lambda rule: rule["digest"] == col("digest")
    )
    matches_df = (
        lookup_join(
            _with_digest(_build_lookup_expressions(urls_df, rules_df), prefix_bytes),
            index_df,
            ["hash_prefix"],
        )
        .select("key", explode(digest_matches).alias("found"))
        .groupBy("key")
        .agg(F.max(col("found").dropFields("digest")).alias("best"))
        .select("key", "best.rule", "best.verdict")
    )
    match_col = unique_column_name(pages_df, "winner")
    outputs = {
        "rule": col(match_col)["rule"],
        "verdict": coalesce(col(match_col)["verdict"], lit(default)),
    }
    return (
        left_join_as_struct(pages_df, join_key, matches_df, match_col)
        .withColumns(parts | outputs)
        .drop(match_col)
    )
