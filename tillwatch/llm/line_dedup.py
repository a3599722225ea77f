"""Deduplicate repeated runs of lines using a suffix array, keeping the first occurrence.

Each text is a sequence of line ids. Suffixes that start with the same run are adjacent in the
suffix array, in one longest common prefix (LCP) interval. The earliest is the run's source. The
others are duplicates, each extending for as long as it matches the source. A run below the length
thresholds still qualifies as boilerplate if its interval spans enough documents.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    bool_and,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    expr,
    flatten,
    inline,
    length,
    lit,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tillwatch.llm.columns import (
    left_join_as_struct,
    evaluate_once,
    document_key,
    has_word,
    unique_column_name,
)
from tillwatch.llm.suffix_array import (
    lead_in_suffix,
    lcp_interval,
    build_suffix_array,
    with_common_prefix,
)
from tillwatch.operators.skew import find_hot_keys, lookup_join, with_group_aggregates
from tillwatch.sources.folders import materialize

_SUFFIX_COLUMNS = ("sequence", "position", "rank", "length")


@dataclass(frozen=True)
class RunThresholds:
    """Thresholds for removing a repeated run: at least `lines` lines or `chars` characters.

    A run found in at least `documents` distinct documents, such as a header or licence line,
    qualifies at any length. Only runs that are both short and rare are treated as coincidental.
    """

    lines: int = 3
    chars: int = 50
    documents: int = 10

    def __post_init__(self):
        if self.lines < 1:
            raise ValueError("a run has at least one line")


def _lines() -> Column:
    return split("text", "\n", -1)


def _find_repeated_lines(docs: DataFrame) -> DataFrame:
    """Return non-unique lines as 128-bit hashes. Only these can be part of a repeated run."""
    lines = materialize(
        docs.select(
            document_key().alias("sequence"),
            F.filter(_lines(), has_word).alias("lines"),
        )
        .select("sequence", posexplode("lines").alias("position", "line"))
        .select(
            "sequence",
            "position",
            length("line").alias("chars"),
            xxhash64("line").alias("high"),
            xxhash64(lit(1), "line").alias("low"),
        )
    )
    hash_cols = ["high", "low"]
    repeated_hashes = materialize(lines.groupBy(*hash_cols).count().filter("count > 1"))
    hot_keys = find_hot_keys(repeated_hashes, hash_cols, col("count"))
    return (
        lookup_join(lines, repeated_hashes.drop("count"), hash_cols, hot=hot_keys)
        .distinct()
        .select("sequence", "position", "chars", array(*hash_cols).alias("symbol"))
    )


def _interval_members(suffixes: DataFrame, thresholds: RunThresholds) -> DataFrame:
    """Pair each suffix with the `depth` and name of its LCP intervals that meet a length threshold.

    A run is skipped if it qualifies both without its first line and without its last, because
    those two shorter runs cover it.
    """
    depths = range(1, thresholds.lines + 1)
    line_lengths = [
        lead_in_suffix("chars", offset) for offset in range(thresholds.lines)
    ]

    def meets_threshold(start: int, depth: int) -> Column:
        if depth in (0, thresholds.lines):
            return lit(depth > 0)
        return sum(line_lengths[start : start + depth]) >= thresholds.chars

    def build_interval(depth: int) -> Column:
        is_needed = meets_threshold(0, depth) & ~(
            meets_threshold(0, depth - 1) & meets_threshold(1, depth - 1)
        )
        interval_name = when(is_needed, lcp_interval(depth))
        return struct(lit(depth).alias("depth"), interval_name.alias("interval_name"))

    return (
        suffixes.withColumn("intervals", array(*map(build_interval, depths)))
        .select(*_SUFFIX_COLUMNS, inline("intervals"))
        .filter("interval_name IS NOT NULL")
    )


def _boilerplate_members(suffixes: DataFrame, thresholds: RunThresholds) -> DataFrame:
    """Like `_interval_members`, but for lines that qualify only by document frequency.

    Each line of a run appears in every document containing the run, so depth 1 covers any length.
    """
    short_lines = suffixes.filter(
        lit(thresholds.lines > 1) & (col("chars") < thresholds.chars)
    ).select(
        *_SUFFIX_COLUMNS, lit(1).alias("depth"), lcp_interval(1).alias("interval_name")
    )
    join_keys = ["interval_name"]
    frequent_intervals = materialize(
        short_lines.groupBy(*join_keys)
        .agg(count("*").alias("count"), count_distinct("sequence").alias("documents"))
        .filter(col("documents") >= thresholds.documents)
    )
    hot_keys = find_hot_keys(frequent_intervals, join_keys, col("count"))
    return lookup_join(
        short_lines, frequent_intervals.select(*join_keys), join_keys, hot=hot_keys
    )


def _find_run_starts(duplicates: DataFrame) -> DataFrame:
    """Return the duplicates that start a run rather than continue one from the same source.

    `lcp` is the line count for runs consisting only of short boilerplate, and null otherwise.
    """
    alignment_keys = ["sequence", "other_sequence", "shift"]
    alignment_window = Window.partitionBy(*alignment_keys).orderBy("position", "depth")
    prev_max_end = F.max(col("position") + col("depth")).over(
        alignment_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    run_window = Window.partitionBy(*alignment_keys, "run")
    n_short_lines = when(
        bool_and("is_short").over(run_window), count("*").over(run_window).cast("int")
    )
    return (
        duplicates.withColumn("shift", col("position") - col("other_position"))
        .withColumn("is_start", coalesce(prev_max_end < col("position"), lit(True)))
        .withColumn("run", count_if("is_start").over(alignment_window))
        .withColumn("lcp", n_short_lines)
        .filter("is_start")
        .drop("depth", "is_short", "shift", "is_start", "run")
    )


def _find_duplicate_occurrences(
    docs: DataFrame, thresholds: RunThresholds
) -> DataFrame:
    suffixes = materialize(build_suffix_array(_find_repeated_lines(docs)))
    long_runs = _interval_members(suffixes, thresholds).withColumn(
        "is_short", lit(False)
    )
    boilerplate = _boilerplate_members(suffixes, thresholds).withColumn(
        "is_short", lit(True)
    )
    source_cols = [expr(f"source.{name} AS other_{name}") for name in _SUFFIX_COLUMNS]
    duplicates = (
        with_group_aggregates(
            materialize(long_runs.unionByName(boilerplate)),
            ["depth", "interval_name"],
            {"source": F.min(struct(*_SUFFIX_COLUMNS))},
        )
        .select(*_SUFFIX_COLUMNS, "depth", "is_short", *source_cols)
        .filter("sequence != other_sequence OR position != other_position")
    )
    run_starts = materialize(_find_run_starts(duplicates))
    # Do not extend short boilerplate, as that could also delete a rare short line following it.
    extended_runs = with_common_prefix(
        run_starts.filter("lcp IS NULL").drop("lcp"), suffixes
    )
    return extended_runs.union(
        run_starts.filter("lcp IS NOT NULL").select(extended_runs.columns)
    )


def find_repeated_runs(
    docs: DataFrame, thresholds: RunThresholds = RunThresholds()
) -> DataFrame:
    """Find the runs that `delete_repeated_runs` deletes, each with the location of its source.

    Returns `doc_id`, `first_line`, `n_lines`, `source_doc_id` and `source_line`. Line numbers are
    zero-based and exclude blank lines. Runs from different sources may overlap.
    """
    return _find_duplicate_occurrences(docs, thresholds).selectExpr(
        "sequence.id AS doc_id",
        "position AS first_line",
        "lcp AS n_lines",
        "other_sequence.id AS source_doc_id",
        "other_position AS source_line",
    )


def _merge_deletion_ranges(duplicates: DataFrame) -> DataFrame:
    """Merge each document's overlapping duplicates into sorted line ranges `[start, end)`."""
    doc_window = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        duplicates.selectExpr(
            "sequence AS key", "position AS start", "position + lcp AS end"
        )
        .withColumn("is_apart", col("start") > prev_max_end)
        .withColumn("cut", count_if("is_apart").over(doc_window))
        .groupBy("key", "cut")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("key")
        .agg(
            sort_array(collect_list(struct("start", "end"))).alias("ranges"),
            F.sum(col("end") - col("start")).alias("n_lines"),
        )
    )


def _remove_line_ranges(ranges: Column) -> Column:
    """Remove the given line ranges from `text`, in time linear in its length."""

    def rebuild_text(lines: Column) -> Column:
        nonblank_indices = array_compact(
            transform(lines, lambda line, i: when(has_word(line), i))
        )

        def slice_retained_lines(indices: Column) -> Column:
            starts = transform(ranges, lambda span: indices[span["end"] - 1] + 1)
            stops = transform(ranges, lambda span: indices[span["start"]])
            return zip_with(
                array_prepend(starts, 0),
                array_append(stops, size(lines)),
                lambda start, stop: F.slice(lines, start + 1, stop - start),
            )

        return array_join(
            flatten(evaluate_once(nonblank_indices, slice_retained_lines)), "\n"
        )

    return evaluate_once(_lines(), rebuild_text)


def _apply_deletions(
    docs: DataFrame, thresholds: RunThresholds, deletions_col: str
) -> DataFrame:
    ranges = col(deletions_col)["ranges"]
    joined_df = left_join_as_struct(
        docs,
        document_key(),
        materialize(
            _merge_deletion_ranges(_find_duplicate_occurrences(docs, thresholds))
        ),
        deletions_col,
    )
    return joined_df.withColumn(
        "text",
        when(ranges.isNull(), col("text")).otherwise(_remove_line_ranges(ranges)),
    )


def delete_repeated_runs(
    docs: DataFrame, thresholds: RunThresholds = RunThresholds()
) -> DataFrame:
    """Remove duplicate runs from `text` and add `n_deleted_lines`, keeping every row.

    Lines are split on line feeds and compared exactly. A line is deleted if it belongs to a run
    that meets `thresholds` by length or document frequency and also starts earlier: under a smaller
    `doc_id` or earlier in the same text. The first occurrence of every line is therefore kept.
    Blank lines are not compared; they are deleted only if the lines on both sides are deleted.

    Null and empty texts are unchanged. Null ids sort first, and texts that share an id are ordered
    by hash. Rows with the same id and text are treated as one document and get the same result.
    Texts may have any length. Other columns pass through, and empty input produces an empty result.
    """
    deletions_col = unique_column_name(docs, "cuts")
    n_deleted = coalesce(col(deletions_col)["n_lines"], lit(0))
    return (
        _apply_deletions(docs, thresholds, deletions_col)
        .withColumn("n_deleted_lines", n_deleted)
        .drop(deletions_col)
    )


def dedup_lines(
    docs: DataFrame, thresholds: RunThresholds = RunThresholds()
) -> DataFrame:
    """Like `delete_repeated_runs`, but keep the input schema and drop rows that lose every line."""
    deletions_col = unique_column_name(docs, "cuts")
    line_count_col = unique_column_name(docs, "total")
    docs_with_counts = docs.withColumn(
        line_count_col, size(F.filter(_lines(), has_word))
    )
    all_lines_deleted = coalesce(
        col(deletions_col)["n_lines"] == col(line_count_col), lit(False)
    )
    return (
        _apply_deletions(docs_with_counts, thresholds, deletions_col)
        .filter(~all_lines_deleted)
        .drop(deletions_col, line_count_col)
    )
