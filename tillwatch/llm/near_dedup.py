"""Group near-duplicates with MinHash LSH, using hub-and-spoke candidates instead of all pairs.

Documents with identical shingle sets are merged first. Each remaining document is compared by exact
Jaccard similarity with the hub of each of its buckets, which resolves nearly all of them.

This misses pairs that are similar to each other but not to the hub. Members of buckets that still
span several groups are therefore re-bucketed by their rarest shingles (prefix filtering), and those
buckets get more hubs until no new edge is possible. No connection within a bucket is lost.
"""

from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    explode_outer,
    expr,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillwatch.llm.batches import map_bytes, encode_utf8
from tillwatch.llm.columns import (
    hash_uniform,
    broadcast_ids_if_small,
    unique_column_name,
)
from tillwatch.llm.minhash import PARITY_WORDS, MinHash, parities
from tillwatch.operators.components import connected_components
from tillwatch.operators.skew import (
    find_hot_keys,
    estimate_hot_keys,
    lookup_join,
    with_group_aggregates,
)
from tillwatch.sources.folders import materialize

# Factor by which the number of hubs per unresolved bucket grows on each iteration.
_HUB_GROWTH = 16
# Approximate number of bucket members per salt value when joining them to a hub.
_STAR_PART = 512
_MEMBER_COLUMNS = ["bucket", "doc_id", "size", "reach", "parities"]


def _meets_jaccard_threshold(
    overlap: Column, size: Column, other_size: Column, minhash: MinHash
) -> Column:
    """Check whether sets of the given sizes that share `overlap` shingles meet the threshold."""
    return 100 * overlap >= minhash.percent * (size + other_size - overlap)


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _with_min_doc_id(df: DataFrame, key: str, output_col: str) -> DataFrame:
    return with_group_aggregates(df, [key], {output_col: F.min("doc_id")})


def _with_groups(members: DataFrame, groups: DataFrame) -> DataFrame:
    joined = members.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.select(
        *members.columns, coalesce("component", "doc_id").alias("group")
    )


def _confirm(pairs: DataFrame, texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Verify candidate (`hub`, `doc_id`) pairs and return the similar ones as edges (`a`, `b`)."""
    # Salt the join and replicate each hub's text once per salt, so a hot hub is split across tasks.
    salt = pmod(xxhash64("doc_id"), lit(_get_shuffle_partitions(pairs)))
    pairs = pairs.select("hub", "doc_id").distinct().withColumn("part", salt)
    hubs = (
        pairs.select("hub", "part")
        .distinct()
        .join(texts.toDF("hub", "hub_text"), "hub")
    )
    compared = map_bytes(
        pairs.join(texts, "doc_id").join(hubs, ["hub", "part"]),
        [encode_utf8("hub_text"), encode_utf8("text")],
        lambda hub_texts, doc_texts: [minhash.are_similar(hub_texts, doc_texts)],
        "is_similar boolean",
        drop=["hub_text", "text", "part"],
    )
    return materialize(
        compared.filter("is_similar").selectExpr("hub AS a", "doc_id AS b")
    )


def _find_unresolved_docs(spokes: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the `doc_id` and `group` of documents that share a bucket with another group."""
    group_bounds = {"low": F.min("group"), "high": F.max("group")}
    hot_keys = estimate_hot_keys(spokes, ["bucket"])
    members = with_group_aggregates(
        _with_groups(spokes, groups), ["bucket"], group_bounds, hot_keys
    )
    return members.filter("low < high").select("doc_id", "group").distinct()


def _with_shingle_sets(texts: DataFrame, minhash: MinHash) -> DataFrame:
    def shingle_batch(batch: list[bytes]) -> list[list]:
        shingle_sets = minhash.shingle_sets(batch)
        signed_hashes = [hashes.view(np.int64) for hashes in shingle_sets]
        return [
            list(map(len, shingle_sets)),
            signed_hashes,
            list(map(parities, shingle_sets)),
        ]

    schema = "size long, shingles array<long>, parities array<long>"
    return map_bytes(
        texts.withColumn("version", xxhash64("text")),
        [encode_utf8()],
        shingle_batch,
        schema,
        [],
    )


def _build_prefix_buckets(shingle_sets: DataFrame, minhash: MinHash) -> DataFrame:
    """Create a `bucket` for each shingle that could be the rarest one two similar texts share.

    Such texts share only that shingle and more frequent ones, so a member's `reach` is an upper
    bound on their overlap. This prefix filter prunes texts that share only boilerplate or a distant
    common source, without generating their pairs.
    """
    text_key = ["doc_id", "version"]
    postings = materialize(
        shingle_sets.select(*text_key, "group", explode("shingles").alias("bucket"))
    )
    shared_shingles = materialize(
        postings.groupBy("bucket")
        .agg(
            F.count("*").alias("holders"),
            (F.min("group") < F.max("group")).alias("is_shared"),
        )
        .filter("is_shared")
    )
    hot_keys = find_hot_keys(shared_shingles, ["bucket"], col("holders"))
    frequency_window = Window.partitionBy(*text_key).orderBy(desc("holders"), "bucket")
    return (
        lookup_join(postings.drop("group"), shared_shingles, ["bucket"], hot=hot_keys)
        .withColumn("reach", F.row_number().over(frequency_window).cast("long"))
        .join(shingle_sets, text_key)
        .filter(100 * col("reach") >= minhash.percent * col("size"))
        .select(*_MEMBER_COLUMNS, "group")
    )


def _find_candidate_members(members: DataFrame, minhash: MinHash) -> DataFrame:
    """Return members that could connect two groups in their bucket, with the bucket's statistics.

    `main_group` is the bucket's largest group, and `n_outside` counts the members outside it.
    """
    members = materialize(members)
    bucket_stats = materialize(
        members.groupBy("bucket", "group")
        .agg(F.count("*").alias("n"), F.min("size").alias("size"))
        .groupBy("bucket")
        .agg(
            max_by("group", struct("n", "group")).alias("main_group"),
            F.sum("n").alias("n_members"),
            (F.sum("n") - F.max("n")).alias("n_outside"),
            F.min("size").alias("least_size"),
        )
        .filter("n_outside > 0")
    )
    hot_keys = find_hot_keys(bucket_stats, ["bucket"], col("n_members"))
    return lookup_join(members, bucket_stats, ["bucket"], hot=hot_keys).filter(
        _meets_jaccard_threshold(col("reach"), col("size"), col("least_size"), minhash)
    )


def _generate_hub_pairs(
    members: DataFrame, is_hub: Column, minhash: MinHash
) -> DataFrame:
    """Pair each new hub with the members of its bucket that could connect it to another group."""
    n_salts = ceil(col("n_members") / _STAR_PART)
    word_indices = range(PARITY_WORDS)
    # Flatten to scalar columns so that the filters below take only nanoseconds per pair.
    fields = {name: col(name) for name in ("doc_id", "group", "size", "reach")}
    fields |= {f"bits_{i}": col("parities")[i] for i in word_indices} | {
        "is_hub": is_hub
    }
    hubs = members.filter(is_hub).select(
        "bucket",
        explode(sequence(lit(0), n_salts - 1)).alias("part"),
        *(value.alias(f"hub_{name}") for name, value in fields.items()),
    )
    spokes = members.select(
        "bucket",
        pmod(xxhash64("doc_id"), n_salts).alias("part"),
        *(value.alias(name) for name, value in fields.items()),
    )
    size = col("size")
    hub_size = col("hub_size")
    percent = minhash.percent
    hamming_distance = expr(
        " + ".join(f"bit_count(bits_{i} ^ hub_bits_{i})" for i in word_indices)
    )
    return (
        spokes.repartition(_get_shuffle_partitions(members), "bucket", "part")
        .join(hubs, ["bucket", "part"])
        .filter("group != hub_group AND (NOT is_hub OR doc_id > hub_doc_id)")
        .filter(
            _meets_jaccard_threshold(
                least("reach", "hub_reach"), size, hub_size, minhash
            )
        )
        .filter(
            hamming_distance * (100 + percent) <= (size + hub_size) * (100 - percent)
        )
        .selectExpr("hub_doc_id AS hub", "doc_id")
    )


def _merge_linked_groups(
    groups: DataFrame, members: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Merge `groups` wherever two `members` of a prefix bucket meet the similarity threshold."""
    for iteration in count(1):
        members = _find_candidate_members(members, minhash)
        n_hubs = _HUB_GROWTH**iteration
        is_sampled = hash_uniform(iteration, "doc_id") * col("n_outside") < n_hubs
        is_hub = (col("group") != col("main_group")) & is_sampled
        new_edges = _confirm(
            _generate_hub_pairs(members, is_hub, minhash), texts, minhash
        )
        if not new_edges.isEmpty():
            groups = connected_components(
                new_edges.union(groups.select("node", "component"))
            )
        # A bucket is resolved once all its members outside the main group have been hubs.
        pending = members.filter(~is_hub & (col("n_outside") > n_hubs))
        if pending.filter("group != main_group").isEmpty():
            return groups
        members = _with_groups(pending.select(_MEMBER_COLUMNS), groups)


def _find_duplicate_components(
    docs: DataFrame, sketches: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return the connected `component` of every document id (`node`) that has a near-duplicate."""
    buckets = explode_outer(when(col("doc_id") == col("original"), col("buckets")))
    canonicalized = _with_min_doc_id(sketches, "digest", "original")
    bucketed = materialize(
        canonicalized.select("doc_id", "original", buckets.alias("bucket"))
    )
    members = bucketed.filter("bucket IS NOT NULL").select("bucket", "doc_id")
    spokes = materialize(
        _with_min_doc_id(members, "bucket", "hub").filter("doc_id != hub")
    )
    candidate_ids = broadcast_ids_if_small(
        spokes.select(explode(array("hub", "doc_id")).alias("doc_id"))
    )
    texts = materialize(
        docs.select("doc_id", "text").join(candidate_ids, "doc_id", "semi").distinct()
    )
    exact_matches = bucketed.filter("bucket IS NULL").select("original", "doc_id")
    groups = connected_components(_confirm(spokes, texts, minhash).union(exact_matches))
    unresolved = materialize(
        _with_shingle_sets(
            texts.join(_find_unresolved_docs(spokes, groups), "doc_id"), minhash
        )
    )
    if unresolved.isEmpty():
        return groups
    return _merge_linked_groups(
        groups,
        _build_prefix_buckets(unresolved, minhash),
        unresolved.select(texts.columns),
        minhash,
    )


def near_duplicate_groups(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each input row.

    Texts are split on ASCII whitespace and A-Z is lowercased. Two documents are connected if the
    Jaccard similarity of their shingle sets is at least the threshold. `component_id` is the
    smallest id in the connected component, and the document with that id is marked `kept`.

    A text without words matches nothing. Rows that share an id are treated as one document, which
    matches if any of its texts does. Rows with a null id are kept and belong to no component.
    Texts are not truncated, and null is treated as empty. Other columns are ignored, and empty
    input yields an empty result.
    """
    sketches = materialize(
        map_bytes(
            docs.select("doc_id", "text"),
            [encode_utf8()],
            minhash.sketch,
            "size long, digest binary, buckets array<long>",
        )
    )
    groups = _find_duplicate_components(
        docs, sketches.filter("size > 0 AND doc_id IS NOT NULL"), minhash
    )
    components = _with_min_doc_id(
        groups.withColumnRenamed("node", "doc_id"), "component", "smallest"
    )
    component_id = coalesce("smallest", "doc_id")
    return sketches.join(components, "doc_id", "left").select(
        "doc_id",
        col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the rows that `near_duplicate_groups` keeps, deduplicated by id and text."""
    dropped_id_col = unique_column_name(docs, "gone")
    row_number_col = unique_column_name(docs, "copy")
    groups = materialize(near_duplicate_groups(docs, minhash))
    dropped_ids = broadcast_ids_if_small(
        groups.filter("NOT kept").select(col("doc_id").alias(dropped_id_col))
    )
    retained_docs = docs.join(
        dropped_ids, col("doc_id") == col(dropped_id_col), "left_anti"
    )
    if groups.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return retained_docs
    # Spark also applies this window group limit before the shuffle, so duplicates cause no skew.
    row_number = F.row_number().over(
        Window.partitionBy("doc_id", xxhash64("text")).orderBy("doc_id")
    )
    return (
        retained_docs.withColumn(row_number_col, row_number)
        .filter(col(row_number_col) == 1)
        .drop(row_number_col)
    )
