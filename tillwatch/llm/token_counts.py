"""Count tokens with a unigram model, caching the scores of shared prefixes in a trie."""

import math
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit
from sentencepiece import SentencePieceProcessor

from tillwatch.llm.batches import map_bytes, encode_utf8

SPACE_MARKER = "▁"
# As in SentencePiece, an out-of-vocabulary character costs this much more than the rarest piece.
UNKNOWN_PENALTY = 10.0

_PRE_TOKEN_PATTERN = re.compile(" +[^ ]*")
# Longer prefixes are rarely shared, so their scores are computed but not cached.
_MAX_DEPTH = 64
# A forward score packs the cost (1e-6 nats, high bits) and token count (low bits) into one integer.
_SCORE_UNIT, _COUNT_BITS = 1e-6, 32
_COUNT_MASK = (1 << _COUNT_BITS) - 1


def read_piece_scores(path: str, from_ranks: bool = False) -> dict[str, float]:
    """Load the non-reserved pieces of a SentencePiece model and their log probabilities.

    BPE models only rank their pieces. Set `from_ranks` to derive Zipf probabilities from the ranks.
    """
    model = SentencePieceProcessor(model_file=path)
    reserved_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    ids = [
        i for i in range(len(model)) if not any(check(i) for check in reserved_checks)
    ]
    if not from_ranks:
        return {model.id_to_piece(i): model.get_score(i) for i in ids}
    harmonic_sum = sum(1 / rank for rank in range(1, len(ids) + 1))
    return {
        model.id_to_piece(i): -math.log(rank * harmonic_sum)
        for rank, i in enumerate(ids, 1)
    }


def _score_to_cost(score: float) -> int:
    return round(-score / _SCORE_UNIT) << _COUNT_BITS


class PrefixTrie:
    """Per-task trie of distinct pre-tokens that caches a Viterbi forward score for each prefix.

    The best segmentation of a prefix is independent of what follows, so each node's score is
    computed once from its ancestors and reused by all its descendants. The trie is cleared when it
    exceeds `max_nodes`, which bounds memory without affecting token counts.

    Nodes are keyed by prefix, so lookups need no traversal from the root.
    """

    def __init__(self, scores: Mapping[str, float], max_nodes: int = 1_000_000):
        self._max_nodes = max_nodes
        self._unknown = _score_to_cost(
            min(scores.values(), default=0.0) - UNKNOWN_PENALTY
        )
        # Index every suffix of every piece so that the backward search can stop early.
        vocab = {
            piece.replace(SPACE_MARKER, " "): score for piece, score in scores.items()
        }
        self._endings = {piece[i:]: 0 for piece in vocab for i in range(len(piece))}
        self._endings.update(
            (piece, _score_to_cost(score) + 1) for piece, score in vocab.items()
        )
        self._longest = max(map(len, vocab), default=1)
        # If no piece contains a newline, tokens never span lines, so lines are scored separately.
        self._parts_lines = not any("\n" in piece for piece in vocab)
        self._forward = {"": 0}

    def __len__(self) -> int:
        """Return the number of cached prefixes."""
        return len(self._forward) - 1

    def _extend(self, word: str, end: int, scores: Sequence[int]) -> int:
        """Compute the forward score of `word[:end]` from the `scores` of the preceding prefixes."""
        get_cost = self._endings.get
        best = scores[-1] + (
            get_cost(word[end - 1]) or self._unknown + len(word[end - 1].encode())
        )
        for length in range(2, end + 1):
            cost = get_cost(word[end - length : end])
            if cost is None:
                break
            if cost and scores[-length] + cost < best:
                best = scores[-length] + cost
        return best

    def _insert(self, word: str) -> int:
        """Add a pre-token's new prefixes to the trie, and return its forward score."""
        if self._parts_lines and "\n" in word:
            lines = word.split("\n")
            return sum(map(self._insert, lines)) + (len(lines) - 1) * (
                self._unknown + 1
            )
        if len(word) > _MAX_DEPTH:
            return self._score_deep(word)
        if len(self._forward) > self._max_nodes:
            self._forward.clear()
            self._forward[""] = 0
        forward_scores = self._forward
        get_cost = self._endings.get
        new_prefixes = []
        while word not in forward_scores:
            new_prefixes.append(word)
            word = word[:-1]
        best = forward_scores[word]
        for prefix in reversed(new_prefixes):
            best += get_cost(prefix[-1]) or self._unknown + len(prefix[-1].encode())
            start = len(prefix) - 2
            while start >= 0 and (cost := get_cost(prefix[start:])) is not None:
                if cost and (score := forward_scores[prefix[:start]] + cost) < best:
                    best = score
                start -= 1
            forward_scores[prefix] = best
        return best

    def _score_deep(self, word: str) -> int:
        """Compute the forward score of a pre-token longer than the maximum trie depth."""
        self._insert(word[:_MAX_DEPTH])
        scores = [self._forward[word[:end]] for end in range(_MAX_DEPTH + 1)]
        for end in range(_MAX_DEPTH + 1, len(word) + 1):
            scores = [*scores[-self._longest :], self._extend(word, end, scores)]
        return scores[-1]

    def count(self, words: Sequence[str]) -> int:
        """Count the tokens in the most likely segmentations of the given pre-tokens."""
        get_cached = self._forward.get
        insert = self._insert
        return sum([(get_cached(word) or insert(word)) & _COUNT_MASK for word in words])


def pre_tokenize(text: str) -> list[str]:
    """Split text before each run of spaces, prepending a space to non-empty text."""
    return (
        _PRE_TOKEN_PATTERN.findall(" " + text.replace(SPACE_MARKER, " "))
        if text
        else []
    )


def count_tokens(docs_df: DataFrame, scores: Mapping[str, float]) -> DataFrame:
    """Replace the `text` column with `n_pre_tokens` and `n_tokens`, without a shuffle.

    `scores` maps pieces to log probabilities. Counts use the most likely segmentation, with ties
    broken by fewest tokens. Out-of-vocabulary characters fall back to one token per UTF-8 byte.
    Null and empty texts count as 0. Every row is counted regardless of its id. Other columns pass
    through unless they share a name with an output column. Empty input yields empty output.
    """
    trie = PrefixTrie(scores)

    def count_batch(texts: list[bytes]) -> tuple[list[int], list[int]]:
        pre_tokens = [pre_tokenize(text.decode(errors="replace")) for text in texts]
        return [len(words) for words in pre_tokens], [
            trie.count(words) for words in pre_tokens
        ]

    return map_bytes(
        docs_df, [encode_utf8()], count_batch, "n_pre_tokens long, n_tokens long"
    )


def token_totals(counts_df: DataFrame, *keys: str) -> DataFrame:
    """Aggregate `count_tokens` output to `n_docs` and `n_tokens` by key. Null keys form a group."""
    token_sum = coalesce(F.sum("n_tokens"), lit(0))
    return counts_df.groupBy(*keys).agg(
        F.count("*").alias("n_docs"), token_sum.alias("n_tokens")
    )
