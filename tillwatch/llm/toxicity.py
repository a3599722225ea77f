"""Score toxicity with two Kneser-Ney bigram models, one for toxic and one for ordinary text.

Both models predict word pieces of up to four bytes, so that rare inflections of an insult share
the counts of its stem. A bigram backs off to per-class continuation counts, which back off to
counts shared by both classes. An n-gram keeps its own count only if its frequency differs
significantly between classes; all other counts are pooled into the next backoff level. This
pruning keeps sampling noise from rare n-grams out of the scores and keeps the models small.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    exp,
    expr,
    greatest,
    lit,
    log,
    shiftright,
    when,
)

from tillwatch.llm.batches import map_bytes, slice_batches, encode_utf8
from tillwatch.llm.labels import sample_labelled_docs
from tillwatch.llm.words import NOT_ALPHANUMERIC, TokenizedTexts
from tillwatch.sources.folders import materialize

CLASSES = ("ordinary", "toxic")
MAX_TABLE_ROWS = 5_000_000

_PIECE_BYTES, _PIECE_BITS = 4, 32
# Pseudocount added to every piece in the shared backoff distribution, including unseen pieces.
_SHARED_PRIOR = 0.5
_BIGRAMS_PER_FLUSH = 1 << 21
_NEWTON_STEPS = 100


@dataclass(frozen=True)
class ToxicitySettings:
    """Training hyperparameters for the toxicity model.

    `rows_per_class` caps the labelled training documents per class. `min_evidence` is the minimum
    G-statistic at which an n-gram's class frequencies are considered significantly different.
    """

    rows_per_class: int = 50_000
    discount: float = 0.75
    min_evidence: float = 20.0


def _extract_bigrams(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return packed bigrams (previous piece in the high bits) and each text's start offset."""
    words = TokenizedTexts(texts, NOT_ALPHANUMERIC)
    pieces, _, word_offsets = words.pieces(_PIECE_BYTES)
    offsets = word_offsets[words.firsts]
    contexts = np.concatenate([np.zeros(1, np.uint64), pieces])
    contexts[offsets] = 0
    return (contexts[:-1] << _PIECE_BITS | pieces).view(np.int64), offsets


def _count_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial document frequencies by label and bigram."""
    buffers, n_buffered = ([], []), 0

    def flush() -> Iterator[pa.RecordBatch]:
        for label, buffer in enumerate(buffers):
            if buffer:
                bigrams, counts = np.unique(np.concatenate(buffer), return_counts=True)
                labels = np.full(len(counts), label, np.int32)
                yield pa.record_batch({"label": labels, "bigram": bigrams, "n": counts})
                buffer.clear()

    for batch in slice_batches(batches):
        bigrams, offsets = _extract_bigrams(batch.column(1).to_pylist())
        labels = batch.column(0).to_pylist()
        for label, doc_bigrams in zip(
            labels, np.split(bigrams, offsets[1:-1]), strict=True
        ):
            buffers[label].append(pd.unique(doc_bigrams))
        if (n_buffered := n_buffered + len(bigrams)) > _BIGRAMS_PER_FLUSH:
            yield from flush()
            n_buffered = 0
    yield from flush()


def _sum_columns(df: DataFrame, *names: str) -> list[float]:
    return list(df.agg(*(coalesce(F.sum(name), lit(0)) for name in names)).first())


def _with_discounted_counts(df: DataFrame, settings: ToxicitySettings) -> DataFrame:
    """Add the G-test flag `is_telling` and discounted counts `<class>_own` (0 if not flagged)."""
    totals = _sum_columns(df, *CLASSES)
    row_total = col(CLASSES[0]) + col(CLASSES[1])
    g_statistic = lit(0.0)
    for name, total in zip(CLASSES, totals, strict=True):
        count = col(name)
        expected = row_total * (total / max(sum(totals), 1))
        g_statistic += when(count > 0, 2 * count * log(count / expected)).otherwise(0.0)
    discounted = {
        f"{name}_own": when(
            col("is_telling"), greatest(col(name) - settings.discount, lit(0.0))
        ).otherwise(0.0)
        for name in CLASSES
    }
    return df.withColumn(
        "is_telling", g_statistic >= settings.min_evidence
    ).withColumns(discounted)


def _collect_log_table(
    df: DataFrame, key: str, fallback: Sequence[float]
) -> tuple[np.ndarray, ...]:
    """Collect a bounded table's keys and per-class log values, appending a row for unseen keys."""
    table = df.select(key, *CLASSES).limit(MAX_TABLE_ROWS + 1).toArrow()
    if table.num_rows > MAX_TABLE_ROWS:
        raise ValueError(
            f"the model has over {MAX_TABLE_ROWS} {key}s; lower rows_per_class"
        )
    values = np.column_stack([table[name].to_numpy() for name in CLASSES])
    return table[key].to_numpy(), np.log(np.vstack([values, fallback]))


def _fit_backoff_models(
    train_df: DataFrame, settings: ToxicitySettings
) -> dict[str, tuple[np.ndarray, ...]]:
    """Fit both models, returning bigram probabilities, backoff weights and piece probabilities."""
    partial_counts_df = train_df.select(
        "label", encode_utf8().alias("text")
    ).mapInArrow(_count_bigrams, "label int, bigram long, n long")
    counts_df = partial_counts_df.groupBy("bigram").agg(
        *(
            F.sum(when(col("label") == label, col("n")).otherwise(0)).alias(name)
            for label, name in enumerate(CLASSES)
        )
    )
    bigrams_df = _with_discounted_counts(materialize(counts_df), settings).withColumns(
        {
            "context": shiftright("bigram", _PIECE_BITS),
            "piece": col("bigram").bitwiseAND((1 << _PIECE_BITS) - 1),
        }
    )

    # A retained bigram counts as one continuation of its piece; a pruned one adds its full count.
    continuations_df = bigrams_df.groupBy("piece").agg(
        *(expr(f"sum(if(is_telling, least({n}, 1), {n}))").alias(n) for n in CLASSES)
    )
    pooled = sum(col(name) - col(f"{name}_own") for name in CLASSES) + _SHARED_PRIOR
    pieces_df = _with_discounted_counts(
        materialize(continuations_df), settings
    ).withColumn("shared", pooled)
    shared, *sums = _sum_columns(
        pieces_df, "shared", *CLASSES, *(f"{name}_own" for name in CLASSES)
    )
    totals = np.maximum(sums[:2], 1)
    shared_weights = (1 - np.array(sums[2:]) / totals) / (shared + _SHARED_PRIOR)
    pieces_df = pieces_df.select(
        "piece",
        *(
            (col(f"{name}_own") / float(total) + col("shared") * float(weight)).alias(
                name
            )
            for name, total, weight in zip(CLASSES, totals, shared_weights, strict=True)
        ),
    )

    contexts_df = (
        bigrams_df.groupBy("context")
        .agg(
            bool_or("is_telling").alias("is_listed"),
            *(
                expr(f"greatest(sum({name}), 1)").alias(f"{name}_total")
                for name in CLASSES
            ),
            *(
                expr(f"1 - sum({n}_own) / greatest(sum({n}), 1)").alias(n)
                for n in CLASSES
            ),
        )
        .where("is_listed")
    )
    significant_df = (
        bigrams_df.where("is_telling")
        .drop(*CLASSES)
        .join(
            contexts_df.withColumnsRenamed({name: f"{name}_rest" for name in CLASSES}),
            "context",
        )
        .join(pieces_df, "piece")
        .withColumns(
            {n: expr(f"{n}_own / {n}_total + {n}_rest * {n}") for n in CLASSES}
        )
    )
    return {
        "bigrams": _collect_log_table(significant_df, "bigram", [1.0, 1.0]),
        "contexts": _collect_log_table(contexts_df, "context", [1.0, 1.0]),
        "pieces": _collect_log_table(
            pieces_df, "piece", shared_weights * _SHARED_PRIOR
        ),
    }


def log_probabilities(tables: dict[str, tuple], bigrams: np.ndarray) -> np.ndarray:
    """Return log P(piece | context) for each bigram and class."""

    def look_up(name: str, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        index, values = tables[name]
        row_indices = index.get_indexer(keys)
        return values.take(row_indices, axis=0), row_indices >= 0

    bigram_log_probs, is_known = look_up("bigrams", bigrams)
    backoff_weights, _ = look_up("contexts", bigrams >> _PIECE_BITS)
    piece_log_probs, _ = look_up("pieces", bigrams & (1 << _PIECE_BITS) - 1)
    return np.where(
        is_known[:, None], bigram_log_probs, backoff_weights + piece_log_probs
    )


def _with_likelihoods(docs_df: DataFrame, tables: dict[str, tuple]) -> DataFrame:
    tables_bc = docs_df.sparkSession.sparkContext.broadcast(tables)

    def score_batch(texts: list[bytes]) -> list[np.ndarray]:
        bigrams, offsets = _extract_bigrams(texts)
        sizes = np.diff(offsets)
        means = np.zeros((len(texts), len(CLASSES)))
        sums = np.add.reduceat(
            log_probabilities(tables_bc.value, bigrams), offsets[:-1][sizes > 0]
        )
        means[sizes > 0] = sums / sizes[sizes > 0, None]
        return [sizes, *means.T.copy()]

    schema = (
        "n_pieces long, ordinary_log_likelihood double, toxic_log_likelihood double"
    )
    return map_bytes(docs_df, [encode_utf8()], score_batch, schema)


def _log_likelihood_ratio() -> Column:
    return col("toxic_log_likelihood") - col("ordinary_log_likelihood")


def _fit_platt_scaling(
    ratios: np.ndarray, labels: np.ndarray, class_sizes: list[int]
) -> tuple[float, float]:
    """Fit the log-odds slope and intercept, weighting classes by their size before sampling."""
    counts = np.bincount(labels, minlength=2)
    if not counts.all():
        return 0.0, np.inf if counts[1] else -np.inf
    weights = (np.array(class_sizes) / sum(class_sizes) / counts)[labels]
    targets = np.where(labels, (counts[1] + 1) / (counts[1] + 2), 1 / (counts[0] + 2))
    features = np.column_stack([ratios, np.ones(len(ratios))])

    def log_loss(coefs: np.ndarray) -> float:
        return weights @ (
            np.logaddexp(0, features @ coefs) - targets * (features @ coefs)
        )

    coefs = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probs = np.exp(-np.logaddexp(0, -features @ coefs))
        hessian = features.T * (weights * probs * (1 - probs)) @ features
        step = np.linalg.pinv(hessian, 1e-12) @ (
            features.T @ (weights * (targets - probs))
        )
        coefs = min(
            (coefs + step / 4**backtrack for backtrack in range(4)), key=log_loss
        )
        if np.abs(step).max() < 1e-9:
            break
    return float(coefs[0]), float(coefs[1])


@dataclass(frozen=True)
class ToxicityModel:
    """Two language models, with Platt scaling from their log-likelihood ratio to log odds."""

    tables: dict[str, tuple[pd.Index, np.ndarray]]
    slope: float
    intercept: float

    @classmethod
    def fit(
        cls,
        docs_df: DataFrame,
        labels_df: DataFrame,
        settings: ToxicitySettings = ToxicitySettings(),
    ) -> "ToxicityModel":
        """Train on the documents labelled 0 or 1 in `labels_df` (`doc_id`, `toxic`).

        Texts are deduplicated within each class, and bigrams within each text. If only one class
        has training texts, every text is scored as that class; if neither does, as ordinary.
        """
        targets_df = labels_df.select("doc_id", col("toxic").alias("label"))
        sample_df, class_sizes = sample_labelled_docs(
            docs_df, targets_df, settings.rows_per_class
        )
        train_df = materialize(sample_df.select("label", "text").distinct())
        raw_tables = _fit_backoff_models(train_df, settings)
        tables = {
            name: (pd.Index(keys), values)
            for name, (keys, values) in raw_tables.items()
        }
        scored_df = _with_likelihoods(train_df, tables).where("n_pieces > 0")
        ratios, labels = (
            scored_df.select(_log_likelihood_ratio(), "label").toArrow().columns
        )
        return cls(
            tables,
            *_fit_platt_scaling(ratios.to_numpy(), labels.to_numpy(), class_sizes),
        )

    def score(self, docs_df: DataFrame) -> DataFrame:
        """Replace the `text` column with `score`, the toxicity probability, without a shuffle.

        Also adds `n_pieces` and each model's mean log likelihood per piece. Scores depend only on
        the text, which is never truncated. Null texts and texts without words score 0. Other
        columns pass through unless they share a name with an output column. Empty input yields
        empty output.
        """
        probability = 1 / (
            1 + exp(-(self.slope * _log_likelihood_ratio() + self.intercept))
        )
        score = when(col("n_pieces") > 0, probability).otherwise(0.0)
        return _with_likelihoods(docs_df, self.tables).withColumn("score", score)
