"""Cluster near-duplicate documents using an exact Jaccard similarity join on word shingles.

Identical sets are deduplicated first, so any number of exact duplicates is processed as one set. Unrelated texts are at
distance 1 from each other and from every pivot, so the triangle inequality cannot prune them. The sets are therefore
blocked by signature into neighbourhoods, without losing any links. These are the initial regions of the metric join,
which finds all links. Only texts that belong to a neighbourhood are read a second time.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightrate.llm.components import connected_components
from nightrate.llm.frames import (
    join_texts,
    prepare_lookup,
    filter_by_keys,
    broadcast_if_small,
    row_key,
    unique_column_name,
)
from nightrate.llm.metric_join import MetricJoin
from nightrate.llm.neighbourhoods import find_neighbourhoods
from nightrate.llm.shingles import Shingling
from nightrate.session import checkpoint_dataframe, default_settings

# Every step is checkpointed to shared storage, so its shuffle files can be deleted without waiting for GC.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def find_near_duplicate_components(
    docs: DataFrame, shingle_words: int = 5, join: MetricJoin = MetricJoin(80)
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `n_links` (the number of linked rows) for each row.

    Text is split on ASCII whitespace and A-Z is lowercased. A text's shingle set contains its distinct n-grams of
    `shingle_words` words, or a single shingle if the text is shorter. Two rows are linked if their Jaccard similarity
    is at least `join.percent`. `component_id` is the minimum id in the row's connected component, including its own.

    Null and empty texts have no shingles and no links, and long texts are not truncated. Duplicate rows are linked to
    each other, but rows that only share an id are not. `component_id` is null only if every id in the component is
    null. Empty input returns no rows, and other input columns are dropped.
    """
    return _assign_components(docs, shingle_words, join, counted=True).select(
        "key.doc_id",
        "n_shingles",
        F.col("first.doc_id").alias("component_id"),
        "n_links",
    )


def remove_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, join: MetricJoin = MetricJoin(80)
) -> DataFrame:
    """Keep one row with the minimum id per component, preserving all columns. See `find_near_duplicate_components`."""
    linked = _assign_components(docs, shingle_words, join, counted=False).filter(
        "n_links > 0"
    )
    duplicate_keys = checkpoint_dataframe(
        linked.groupBy("key", "first").count().filter("key <> first OR count > 1")
    )
    unique_docs = filter_by_keys(docs, duplicate_keys, "anti")
    repeated_canonical_keys = duplicate_keys.filter("key = first")
    if not repeated_canonical_keys.count():
        return unique_docs
    key_col = unique_column_name(docs, "key")
    deduplicated = (
        filter_by_keys(docs, repeated_canonical_keys, "semi")
        .withColumn(key_col, row_key())
        .dropDuplicates([key_col])
        .drop(key_col)
    )
    return unique_docs.union(deduplicated)


def _assign_components(
    docs: DataFrame, shingle_words: int, join: MetricJoin, counted: bool
) -> DataFrame:
    """Return each row's `key`, `n_shingles`, minimum component key (`first`) and `n_links` (exact if `counted`)."""
    shingling = Shingling(shingle_words, join.percent)
    texts = docs.select(row_key().alias("key"), "text")
    sketches = texts.select("key", shingling.sketch().alias("sketch")).select(
        "key", "sketch.*"
    )
    with default_settings(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        # Checkpoint so the generated row ids are stable before anything depends on them.
        sketches = checkpoint_dataframe(
            sketches.withColumn("row_no", F.monotonically_increasing_id())
        )
        sets = _deduplicate_sets(sketches)
        members = (
            _get_region_texts(texts, sketches, sets)
            .withColumn("shingles", shingling.shingles())
            .drop("text")
        )
        linked = prepare_lookup(
            _get_linked_sets(sets, checkpoint_dataframe(join.links(members, counted)))
        )
    return sketches.join(linked, "digest", "left").select(
        "key",
        "n_shingles",
        F.coalesce("first", "key").alias("first"),
        F.zeroifnull("n_links").alias("n_links"),
    )


def _deduplicate_sets(sketches: DataFrame) -> DataFrame:
    """Deduplicate non-empty sets by `digest`, returning a `set_id`, the minimum `key` and `n_copies` for each."""
    by_digest = sketches.filter("n_shingles > 0").groupBy("digest")
    return checkpoint_dataframe(
        by_digest.agg(
            F.min("row_no").alias("set_id"),
            F.min("key").alias("key"),
            F.count("*").alias("n_copies"),
        )
    )


def _get_region_texts(
    texts: DataFrame, sketches: DataFrame, sets: DataFrame
) -> DataFrame:
    """Return the `region` and a representative `text` for each set that belongs to a neighbourhood."""
    node = F.xxhash64("digest").alias("node")
    regions = broadcast_if_small(
        find_neighbourhoods(sketches.select(node, "signatures"))
    )
    sets_with_region = (
        sets.select(node, "key", "set_id", "n_copies")
        .join(regions, "node")
        .drop("node")
    )
    return (
        join_texts(texts, sets_with_region, "key")
        .drop("key")
        .dropDuplicates(["set_id"])
    )


def _get_linked_sets(sets: DataFrame, links: DataFrame) -> DataFrame:
    """Return `first` and `n_links` by `digest` for sets that have exact duplicates or links."""
    components = connected_components(links.select("set_id", "root")).toDF(
        "set_id", "component"
    )
    degrees = (
        links.groupBy("set_id")
        .agg(F.sum("n_links").alias("n_links"))
        .join(components, "set_id")
    )
    sets_with_component = sets.join(prepare_lookup(degrees), "set_id", "left").select(
        "digest",
        "key",
        F.coalesce("component", "set_id").alias("component"),
        (F.col("n_copies") - 1 + F.zeroifnull("n_links")).alias("n_links"),
    )
    linked = checkpoint_dataframe(sets_with_component.filter("n_links > 0"))
    canonical_keys = linked.groupBy("component").agg(F.min("key").alias("first"))
    return linked.join(prepare_lookup(canonical_keys), "component").select(
        "digest", "first", "n_links"
    )
