"""Cluster near-duplicate documents using Order MinHash LSH buckets, verifying candidates by banded alignment.

Buckets are never expanded into all pairs or capped in size:

1. Deduplicate exact copies.
2. Align each bucket member with the bucket's most central member (the hub). This links a cluster of any size in
   linear work and resolves most buckets.
3. Where the remaining members still span several clusters, run an exact search for edges between those clusters with
   prefix filtering. Two near duplicates must share one of their rarest shingles (Xiao et al., "Efficient similarity
   joins for near duplicate detection", 2008), whereas texts with only boilerplate in common do not. Among texts that
   share such a shingle, the likeliest matches are compared with the other clusters first, until the clusters merge or
   no candidates remain.

Hot keys are aggregated before each shuffle, and every join reads materialized tables so that adaptive query execution
can split skewed partitions.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.llm.execution import map_rows, sparing_disk
from meterlake.llm.order_minhash import (
    ROUNDING_TOLERANCE,
    OrderMinHash,
    hash_shingle_occurrences,
)
from meterlake.llm.texts import deduplicate_texts, text_digest, row_struct
from meterlake.operators.components import connected_components
from meterlake.operators.ordered import top_n_per_group
from meterlake.sources.scratch import materialize, materialize_with_metric

# Maximum probes per shingle in the first round, and the growth factor per round. Neither affects the result.
FIRST_PROBES, PROBE_GROWTH = 16, 4


def cluster_near_duplicates(
    docs: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Return each row's ``doc_id`` and ``class_id``, the minimum id in its connected component of near duplicates.

    Null text is treated as empty, and all texts without words form one cluster. Null ids sort last, so ``class_id`` is
    null only if every id in the cluster is. Duplicate rows get the same cluster, other columns are ignored, and empty
    input gives no rows.
    """
    clusters = _cluster_texts(docs, method)
    return (
        docs.select("doc_id", text_digest())
        .join(clusters, "digest")
        .select("doc_id", "class_id")
    )


def drop_near_duplicates(
    docs: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Keep the row with the minimum ``doc_id`` in each :func:`cluster_near_duplicates` cluster, with all its columns.

    Ties, such as duplicate rows, are broken by row content, and exactly one row is kept.
    """
    representatives = _cluster_texts(docs, method).where("leads").select("digest")
    order = [
        F.col("row.doc_id").asc_nulls_last(),
        F.col("row").dropFields("text").cast("string"),
    ]
    row_number = F.row_number().over(Window.partitionBy("digest").orderBy(*order))
    # Spark also applies the row number limit before the shuffle, so heavily duplicated texts do not cause skew.
    deduplicated = (
        docs.select(row_struct(), text_digest())
        .withColumn("place", row_number)
        .where("place = 1")
    )
    return deduplicated.join(representatives, "digest", "left_semi").select("row.*")


def _cluster_texts(docs: DataFrame, method: OrderMinHash) -> DataFrame:
    """Return each distinct text's ``digest``, ``class_id`` and a ``leads`` flag marking the cluster representative."""
    with sparing_disk(docs.sparkSession):
        texts = deduplicate_texts(docs)
        candidates = _find_lsh_candidates(texts, method)
        edges = _build_star_edges(candidates)
        clusters = connected_components(
            _verified(edges.selectExpr("text_id AS a", "hub AS b"), candidates, method)
        )
        rare_shingles = _select_rarest_shingles(
            _find_unresolved_texts(candidates, edges, clusters), method
        )
        merges = list(_iter_cluster_merges(rare_shingles, candidates, method))
        return _assign_cluster_ids(
            _assign_clusters(
                texts.select("text_id", "digest", "doc_id"), clusters, *merges
            )
        )


def _find_lsh_candidates(texts: DataFrame, method: OrderMinHash) -> DataFrame:
    """Return the texts that share at least one LSH bucket, with their shared ``buckets`` and ``centrality``.

    A text that is similar to its whole cluster falls in the cluster's largest buckets, so it ranks as most central.
    Ties go to the shortest text, because it has the least unique content.
    """
    sketches = map_rows(
        texts,
        lambda text: (method.sketch(text),),
        ["text"],
        "buckets array<long>",
        ["text_id"],
    )
    members = materialize(sketches).select(
        "text_id", F.explode("buckets").alias("bucket")
    )
    shared_buckets = materialize(members.groupBy("bucket").count().where("count > 1"))
    per_text = members.join(shared_buckets, "bucket").groupBy("text_id")
    candidates = per_text.agg(
        F.collect_list("bucket").alias("buckets"), F.sum("count").alias("neighbours")
    )
    centrality = F.struct(
        "neighbours", (-F.octet_length("text")).alias("brevity"), "digest"
    ).alias("centrality")
    return materialize(
        texts.join(candidates, "text_id").select(
            "text_id", "text", "buckets", centrality
        )
    )


def _build_star_edges(candidates: DataFrame) -> DataFrame:
    """Build a star graph for each ``bucket``, with an edge to its ``hub`` from every other ``text_id``."""
    members = candidates.withColumn("bucket", F.explode("buckets"))
    rank = F.struct(F.size("buckets"), "centrality")
    hubs = materialize(
        members.groupBy("bucket").agg(F.max_by("text_id", rank).alias("hub"))
    )
    return materialize(
        members.select("bucket", "text_id").join(hubs, "bucket").where("text_id != hub")
    )


def _verified(pairs: DataFrame, texts: DataFrame, method: OrderMinHash) -> DataFrame:
    """Materialize the distinct rows of ``pairs`` whose texts ``a`` and ``b`` are verified as near duplicates."""
    columns, pairs = pairs.columns, pairs.distinct()
    for side in ("a", "b"):
        pairs = pairs.join(
            texts.select(
                F.col("text_id").alias(side), F.col("text").alias(f"text_{side}")
            ),
            side,
        )
    compared = map_rows(
        pairs,
        lambda a, b: (method.are_near(a, b),),
        ["text_a", "text_b"],
        "near boolean",
        columns,
    )
    return materialize(compared.where("near").drop("near"))


def _assign_clusters(rows: DataFrame, *components: DataFrame) -> DataFrame:
    """Add the final ``component`` of each ``text_id``. Each mapping's nodes are the previous mapping's components."""
    return reduce(
        _merge_components, components, rows.withColumn("component", F.col("text_id"))
    )


def _merge_components(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = rows.withColumnRenamed("component", "node").join(
        components, "node", "left"
    )
    return joined.withColumn("component", F.coalesce("component", "node")).drop("node")


def _find_unresolved_texts(
    candidates: DataFrame, edges: DataFrame, clusters: DataFrame
) -> DataFrame:
    """Return texts that share a bucket with another cluster, ignoring the bucket's hub, which was already compared."""
    members = materialize(_assign_clusters(edges.drop("hub"), clusters))
    mixed = (
        members.groupBy("bucket")
        .agg((F.min("component") != F.max("component")).alias("mixed"))
        .where("mixed")
    )
    unresolved = (
        members.join(materialize(mixed), "bucket", "left_semi")
        .select("text_id", "component")
        .distinct()
    )
    return candidates.select("text_id", "text").join(unresolved, "text_id")


def _select_rarest_shingles(texts: DataFrame, method: OrderMinHash) -> DataFrame:
    """Return the shingles in each text's prefix that also occur in another text, for prefix filtering.

    The prefix is a text's rarest shingles, one more than can go unmatched at the similarity threshold. ``rest`` counts
    the text's shingles that are no rarer than the row's ``shingle``. Texts that differ only in shingles unique to them
    align identically with every other text, so only one of them is kept per cluster.
    """

    def hash_shingles(text: str) -> tuple[np.ndarray, int]:
        shingles = hash_shingle_occurrences(method.shingles(text))
        return shingles.view(np.int64), len(shingles)

    output_schema = "shingles array<long>, length int"
    texts = materialize(
        map_rows(
            texts, hash_shingles, ["text"], output_schema, keep=["text_id", "component"]
        )
    )
    shingles = texts.select(
        "text_id", F.posexplode("shingles").alias("place", "shingle")
    )
    shared_shingles = materialize(
        shingles.groupBy("shingle").count().where("count > 1")
    )
    per_text = shingles.join(shared_shingles, "shingle").groupBy("text_id")
    ranked = per_text.agg(
        F.sort_array(F.collect_list(F.struct("count", "shingle")), asc=False)[
            "shingle"
        ].alias("commonest_first"),
        F.bit_xor(F.xxhash64("place", "shingle")).alias("shared_part"),
    )
    min_overlap = F.ceil(method.similarity * F.col("length") - ROUNDING_TOLERANCE).cast(
        "int"
    )
    eligible = (
        texts.drop("shingles")
        .join(ranked, "text_id")
        .where(F.size("commonest_first") >= min_overlap)
    )
    prefixes = eligible.withColumn(
        "rarest", F.slice("commonest_first", min_overlap, "length")
    ).drop("commonest_first")
    rows = prefixes.dropDuplicates(["component", "length", "shared_part"]).select(
        "text_id",
        "component",
        "length",
        F.posexplode("rarest").alias("place", "shingle"),
    )
    return materialize(
        rows.withColumn("rest", min_overlap + F.col("place")).drop("place")
    )


def _iter_cluster_merges(
    rare_shingles: DataFrame, texts: DataFrame, method: OrderMinHash
) -> Iterator[DataFrame]:
    """Yield, per round, the components formed by edges between the clusters from :func:`_select_rarest_shingles`.

    A probe text is compared with all texts in other clusters that share its shingle, then removed for that shingle. If
    few texts are outside a shingle's largest cluster, they all become probes, which resolves the shingle. Otherwise
    only the top-scoring texts inside and outside that cluster are used, one each, since they are likely to merge most
    of the rest. This keeps each round's work linear in the number of texts.
    """
    max_probes = FIRST_PROBES
    probe_score = F.col("rest") - method.aligned_share * F.col("length")
    while True:
        cross_cluster, max_outside_count = _find_cross_cluster_shingles(
            rare_shingles, method
        )
        if not max_outside_count:
            return
        is_hot = F.col("outsiders") > max_probes
        top_ranked = top_n_per_group(
            cross_cluster.where(is_hot),
            ["shingle", "in_largest"],
            [probe_score.desc(), "text_id"],
            1,
        )
        probes = cross_cluster.where(~is_hot & ~F.col("in_largest")).union(
            top_ranked.drop("rank")
        )
        pairs = (
            probes.alias("a")
            .join(cross_cluster.alias("b"), "shingle")
            .where("a.component != b.component")
            .where(
                _meets_overlap_threshold(
                    F.least("a.rest", "b.rest"), "a.length", "b.length", method
                )
            )
            .selectExpr(
                "a.text_id AS a",
                "b.text_id AS b",
                "a.component AS class_a",
                "b.component AS class_b",
            )
        )
        components = connected_components(
            _verified(pairs, texts, method).selectExpr("class_a AS a", "class_b AS b")
        )
        yield components
        if max_outside_count <= max_probes:
            return
        remaining = cross_cluster.where(is_hot).join(
            top_ranked, ["shingle", "text_id"], "left_anti"
        )
        rare_shingles = materialize(
            _merge_components(remaining.select(rare_shingles.columns), components)
        )
        max_probes *= PROBE_GROWTH


def _find_cross_cluster_shingles(
    rare_shingles: DataFrame, method: OrderMinHash
) -> tuple[DataFrame, int | None]:
    """Return the rows whose shingle occurs in several clusters, and the maximum ``outsiders`` count.

    ``in_largest`` flags texts in the shingle's largest cluster, and ``outsiders`` counts the texts outside it. Rows
    with too few remaining shingles to match even the shortest text with that shingle are filtered out.
    """
    per_cluster = rare_shingles.groupBy("shingle", "component").agg(
        F.count("*").alias("texts"), F.min("length").alias("length")
    )
    per_shingle = per_cluster.groupBy("shingle").agg(
        F.max_by("component", "texts").alias("largest"),
        F.min("length").alias("shortest"),
        (F.sum("texts") - F.max("texts")).alias("outsiders"),
    )
    cross_cluster = (
        rare_shingles.join(materialize(per_shingle.where("outsiders > 0")), "shingle")
        .where(_meets_overlap_threshold(F.col("rest"), "length", "shortest", method))
        .withColumn("in_largest", F.col("component") == F.col("largest"))
        .drop("largest", "shortest")
    )
    return materialize_with_metric(
        cross_cluster, F.max(F.when(~F.col("in_largest"), F.col("outsiders")))
    )


def _meets_overlap_threshold(
    overlap: Column, length_col: str, other_length_col: str, method: OrderMinHash
) -> Column:
    return (
        overlap
        >= method.aligned_share * (F.col(length_col) + F.col(other_length_col))
        - ROUNDING_TOLERANCE
    )


def _assign_cluster_ids(members: DataFrame) -> DataFrame:
    members = materialize(members)
    representative = F.min(
        F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "digest")
    ).alias("first")
    joined = members.join(
        materialize(members.groupBy("component").agg(representative)), "component"
    )
    is_representative = F.col("digest") == F.col("first.digest")
    return joined.select(
        "digest",
        F.col("first.doc_id").alias("class_id"),
        is_representative.alias("leads"),
    )
