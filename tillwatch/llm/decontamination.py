"""Find benchmark passages in documents using a set similarity join with prefix filtering.

Each passage is a set of word shingles, ordered by ascending corpus frequency. A document span with
enough overlap must contain one of the first few, so only that prefix is joined. Length and position
filters prune the candidates, and the rest are verified against the shingle text in every window of
the passage's size. The corpus is scanned once.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    asc_nulls_first,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    greatest,
    inline,
    least,
    lit,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
)

from tillwatch.llm.batches import map_bytes, encode_utf8
from tillwatch.llm.columns import (
    ascii_lower,
    evaluate_once,
    document_key,
    broadcast_ids_if_small,
    unique_column_name,
)
from tillwatch.llm.words import NOT_ALPHANUMERIC, TokenizedTexts
from tillwatch.sources.folders import materialize

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# The Bloom filter has 2^16 to 2^23 cells of 64 bits. Overfilling it only adds false positives.
_MIN_CELL_BITS, _MAX_CELL_BITS = 16, 23
_BITS_PER_SHINGLE = 4


@dataclass(frozen=True)
class MatchConfig:
    """Criteria for matching a benchmark passage in a document.

    A passage is `window` consecutive words of an item, or the whole item if it is shorter. It
    matches a document span of the same length that contains `percent` of its distinct shingles of
    `shingle` words. With `verbatim`, the span must also match the passage word for word.
    """

    window: int = 10
    shingle: int = 5
    percent: int = 100
    verbatim: bool = True

    def __post_init__(self):
        if not (1 <= self.shingle <= self.window and 0 < self.percent <= 100):
            raise ValueError("shingle must be 1 to window words, and percent 1 to 100")
        if self.verbatim and self.percent < 100:
            raise ValueError("a verbatim passage has 100 percent of the shingles")


def _word_ngrams(words: Column, n: int) -> Column:
    """Return space-joined word n-grams, or all words as one entry if there are fewer than `n`."""
    starts = sequence(lit(1), greatest(size(words) - n + 1, lit(1)))
    return transform(starts, lambda start: array_join(F.slice(words, start, n), " "))


def _passages(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    words = regexp_extract_all(ascii_lower(col("text")), lit(WORD_PATTERN), 0)
    passages = evaluate_once(words, lambda tokens: _word_ngrams(tokens, config.window))
    exploded_df = benchmark.select("item_id", explode(passages).alias("passage"))
    return exploded_df.filter("passage != ''").distinct()


def _passage_shingles(passages: DataFrame, config: MatchConfig) -> DataFrame:
    """Return one row per distinct passage and `shingle`, with the overlap `needed` for a match."""
    words = split("passage", " ")
    shingle_sets = (
        passages.select("passage")
        .distinct()
        .select(
            "passage",
            size(words).alias("length"),
            evaluate_once(
                words, lambda tokens: _word_ngrams(tokens, config.shingle)
            ).alias("shingles"),
        )
        .withColumn("size", size(array_distinct("shingles")))
    )
    return shingle_sets.select(
        "*",
        ceil(col("size") * config.percent / 100).alias("needed"),
        explode(array_distinct("shingles")).alias("shingle"),
    )


def _bloom_indices_and_masks(
    hashes: np.ndarray, index_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    masks = np.zeros(len(hashes), np.uint64)
    for i in range(_BITS_PER_SHINGLE):
        masks |= np.uint64(1) << (hashes >> 6 * i & 63)
    return (hashes >> 64 - index_bits).view(np.int64), masks.view(np.int64)


def _build_bloom_filter(shingles: DataFrame, index_bits: int) -> np.ndarray:
    def hash_batch(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        words = TokenizedTexts(texts, NOT_ALPHANUMERIC)
        hashes = np.empty(len(texts), np.uint64)
        for width in np.unique(words.counts):
            row_indices = np.flatnonzero(words.counts == width)
            hashes[row_indices] = words.shingle_hashes(width)[words.firsts[row_indices]]
        return _bloom_indices_and_masks(hashes, index_bits)

    texts = shingles.selectExpr("shingle AS text")
    masks_df = map_bytes(texts, [encode_utf8()], hash_batch, "cell long, bits long")
    cell_masks = masks_df.groupBy("cell").agg(bit_or("bits").alias("bits")).toArrow()
    cells = np.zeros(1 << index_bits, np.int64)
    cells[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
    return cells


def _scan(docs: DataFrame, shingles: DataFrame, config: MatchConfig) -> DataFrame:
    """Return each document's `n_words` and `sightings`, the shingles that pass the Bloom filter."""
    n_shingles, widths = shingles.agg(
        count("*"), collect_set(least("length", lit(config.shingle)))
    ).first()
    index_bits = min(max(n_shingles.bit_length() + 1, _MIN_CELL_BITS), _MAX_CELL_BITS)
    bloom = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(shingles, index_bits)
    )

    def scan_batch(texts: list[bytes]) -> tuple[np.ndarray, list[list[tuple]]]:
        words = TokenizedTexts(texts, NOT_ALPHANUMERIC)
        candidates = [[] for _ in texts]
        for width in widths:
            cell_indices, masks = _bloom_indices_and_masks(
                words.shingle_hashes(width), index_bits
            )
            might_contain = (bloom.value[cell_indices] & masks) == masks
            offsets = np.flatnonzero(might_contain & (words.remaining >= width))
            doc_indices = np.searchsorted(words.firsts, offsets, "right") - 1
            for offset, doc_idx in zip(
                offsets.tolist(), doc_indices.tolist(), strict=True
            ):
                shingle = words.spell(offset, width).decode(errors="replace")
                candidates[doc_idx].append(
                    (offset - int(words.firsts[doc_idx]), width, shingle)
                )
        return words.counts, candidates

    return map_bytes(
        docs.select(document_key().alias("key"), "text"),
        [encode_utf8()],
        scan_batch,
        "n_words long, sightings array<struct<position: int, width: int, shingle: string>>",
    )


def _select_prefix_shingles(shingles: DataFrame, candidates: DataFrame) -> DataFrame:
    """Select each passage's rarest shingles: one more than a match is allowed to miss."""
    frequency_window = Window.partitionBy("passage").orderBy(
        asc_nulls_first("count"), "shingle"
    )
    return (
        shingles.join(candidates.groupBy("shingle").count(), "shingle", "left")
        .withColumn("place", row_number().over(frequency_window))
        .filter("place <= size - needed + 1 AND count IS NOT NULL")
        .drop("place", "count")
    )


def _verified_windows(
    candidates: DataFrame, prefixes: DataFrame, config: MatchConfig
) -> DataFrame:
    radius = config.window - config.shingle
    neighbor_window = (
        Window.partitionBy("key", "width")
        .orderBy("position")
        .rangeBetween(-radius, radius)
    )
    neighbors = collect_list(struct("position", "shingle")).over(neighbor_window)
    position = col("position")
    start = col("start")
    min_overlap = col("needed")
    max_offset = col("length") - col("width")
    last_start = greatest(col("n_words") - col("length"), lit(0))
    starts = sequence(
        greatest(position - max_offset, lit(0)), least(position, last_start)
    )
    window_shingles = F.filter(
        "nearby", lambda x: x["position"].between(start, start + max_offset)
    )

    is_long_enough = col("n_words") - col("width") + 1 >= min_overlap
    has_enough_positions = size("inside") >= min_overlap
    overlap = size(array_intersect("inside", "shingles"))
    windows = (
        candidates.withColumn("nearby", neighbors)
        .join(prefixes, "shingle")
        .filter(is_long_enough & (size("nearby") >= min_overlap))
        .withColumn("start", explode(starts))
        .withColumn("inside", window_shingles["shingle"])
        .filter(has_enough_positions & (overlap >= min_overlap))
    )
    if config.verbatim:
        windows = windows.filter("inside = shingles")
    return windows.select(
        "key",
        "passage",
        "start",
        least(start + col("length"), "n_words").alias("end"),
        (overlap / col("size")).alias("containment"),
    )


class ContaminationDetector:
    """Detect passages from a `benchmark` (`item_id`, `text`) in `docs`.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Null
    texts and texts without words never match. Each row is matched on its own text, so null and
    duplicate ids are safe. An item with a null id still flags words but is omitted from `item_ids`.
    Duplicate items count once, text is never truncated, and an empty input has no matches. Other
    columns are ignored, regardless of their names.
    """

    def __init__(
        self,
        docs: DataFrame,
        benchmark: DataFrame,
        matching: MatchConfig = MatchConfig(),
    ):
        self._docs = docs
        self._passages = materialize(_passages(benchmark, matching))
        shingles = _passage_shingles(self._passages, matching)
        self._scanned = materialize(_scan(docs, shingles, matching))
        candidates = self._scanned.select(
            "key", "n_words", inline("sightings")
        ).distinct()
        prefixes = materialize(_select_prefix_shingles(shingles, candidates))
        self._windows = _verified_windows(candidates, prefixes, matching)

    def matches(self) -> DataFrame:
        """Return each match's `doc_id`, `item_id`, word range `[start, end)` and `containment`."""
        matches_df = self._windows.join(self._passages, "passage")
        return matches_df.selectExpr(
            "key.id AS doc_id", "item_id", "start", "end", "containment"
        ).distinct()

    def report(self) -> DataFrame:
        """Return `doc_id`, `n_words`, `n_hit` (matched word count) and `item_ids` per input row."""
        spans = collect_set(struct("start", "end"))
        matched_positions = transform(
            spans, lambda span: sequence(span["start"], span["end"] - 1)
        )
        match_stats = (
            self._windows.join(self._passages, "passage")
            .groupBy("key")
            .agg(
                size(array_distinct(flatten(matched_positions)))
                .cast("long")
                .alias("n_hit"),
                sort_array(collect_set("item_id")).alias("item_ids"),
            )
        )
        return self._scanned.join(match_stats, "key", "left").select(
            col("key.id").alias("doc_id"),
            "n_words",
            coalesce("n_hit", lit(0)).alias("n_hit"),
            coalesce("item_ids", array()).alias("item_ids"),
        )

    def clean_documents(self) -> DataFrame:
        """Return the input rows that have no benchmark match, unchanged."""
        key_col = unique_column_name(self._docs, "key")
        contaminated_keys = broadcast_ids_if_small(
            self._windows.select(col("key").alias(key_col))
        )
        return self._docs.join(
            contaminated_keys, document_key() == col(key_col), "left_anti"
        )
