"""Cluster near-duplicate documents with MinHash LSH, avoiding all-pairs comparisons in buckets.

1. Deduplicate documents with identical shingle sets.
2. Compare each member of an LSH bucket only with the bucket's centre: first by signature, then by
   full shingle set. The verified edges form the initial connected components.
3. A bucket that still spans multiple components may have missed edges between its other members.
   Find all of these with an exact prefix filter, then merge the components again.
"""

from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.llm.components import find_connected_components
from rollbook.llm.frames import skew_join, with_file_compaction
from rollbook.llm.minhash import SKETCH_SCHEMA, MinHasher
from rollbook.llm.tasks import map_texts
from rollbook.operators.joins import lookup_join
from rollbook.sources.scratch import Materialiser, materialize, workspace


def _compute_sketches(
    documents: DataFrame, hasher: MinHasher, with_shingles: bool = False
) -> DataFrame:
    schema = SKETCH_SCHEMA + ", shingles array<long>" * with_shingles
    sketch_fn = partial(hasher.sketch, with_shingles=with_shingles)
    sketch = map_texts(documents.sparkSession, sketch_fn, schema).alias("sketch")
    return documents.select(F.col("doc_id").alias("node"), sketch).select(
        "node", "sketch.*"
    )


def _is_similar(
    overlap: Column, size: Column, other_size: Column, threshold: Fraction
) -> Column:
    union_size = size + other_size - overlap
    return (
        overlap.cast("long") * threshold.denominator >= union_size * threshold.numerator
    )


def _build_bucket_star_edges(
    sketches: DataFrame, hasher: MinHasher, checkpoint: Materialiser
) -> DataFrame:
    """Pair each `node` in a `bucket` with the bucket's `centre`, excluding self-loops.

    The centre is the member with the highest centrality (`pull`), the total size of its buckets.
    """
    node_buckets = sketches.select(
        "node", F.explode(hasher.buckets(F.col("signature"))).alias("bucket")
    )
    shared_buckets = checkpoint(
        node_buckets.groupBy("bucket").count().where(F.col("count") > 1)
    )
    centrality = F.sum("count").over(Window.partitionBy("node")).alias("pull")
    members = checkpoint(
        skew_join(node_buckets, shared_buckets, "bucket")
        .distinct()
        .select("bucket", "node", centrality)
    )
    centre = F.max_by("node", F.struct("pull", F.bitwise_not("node"))).alias("centre")
    centres = checkpoint(members.groupBy("bucket").agg(centre))
    return skew_join(members, centres, "bucket").where(F.col("node") != F.col("centre"))


def _join_pair_columns(
    pairs: DataFrame, shingle_sets: DataFrame, *columns: str
) -> DataFrame:
    """Join `columns` for nodes `a` and `b` as structs `one` and `other`. `b` may have hot keys."""
    a_df = shingle_sets.select(
        F.col("node").alias("a"), F.struct(*columns).alias("one")
    )
    b_df = shingle_sets.select(
        F.col("node").alias("b"), F.struct(*columns).alias("other")
    )
    return lookup_join(pairs, b_df, ["b"]).join(a_df, "a")


def _confirmed(
    pairs: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the pairs (a, b) whose exact Jaccard similarity meets the threshold."""
    overlap = F.size(F.array_intersect("one.shingles", "other.shingles"))
    is_match = _is_similar(
        overlap, F.col("one.n_shingles"), F.col("other.n_shingles"), threshold
    )
    return (
        _join_pair_columns(pairs, shingle_sets, "n_shingles", "shingles")
        .where(is_match)
        .select("a", "b")
    )


def _distinct_endpoints(pairs: DataFrame, output_col: str) -> DataFrame:
    return pairs.select(F.explode(F.array("a", "b")).alias(output_col)).distinct()


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = skew_join(df, components, "node", "left")
    return joined.withColumn("component", F.coalesce("component", "node"))


def _find_cross_component_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the values of `key` that occur in multiple components, with their `frequency`."""
    spans_components = (F.min("component") < F.max("component")).alias("spans")
    key_stats = df.groupBy(key).agg(F.count("*").alias("frequency"), spans_components)
    return key_stats.where("spans").drop("spans")


def _find_unresolved_nodes(
    star_edges: DataFrame, components: DataFrame, checkpoint: Materialiser
) -> DataFrame:
    """Return the nodes that share a bucket with a not-yet-compared node from another component."""
    labelled = _with_component(star_edges, components)
    unresolved = skew_join(
        labelled,
        checkpoint(_find_cross_component_keys(labelled, "bucket")),
        "bucket",
        "left_semi",
    )
    return checkpoint(unresolved.select("node", "component", "pull").distinct())


def _prefix_filter_pairs(
    shingle_sets: DataFrame, threshold: Fraction, checkpoint: Materialiser
) -> DataFrame:
    """Return all cross-component candidate pairs (a, b) that could meet the threshold.

    Such a pair can only share shingles that occur in multiple components. With those sorted by
    ascending frequency, the first shared shingle must be followed by enough others in both sets.
    Boilerplate shared by many otherwise different documents therefore produces no candidates.
    """
    node_cols = ["node", "component", "pull", "n_shingles"]
    postings = shingle_sets.select(
        *node_cols, "digest", F.explode("shingles").alias("shingle")
    )
    shared_postings = skew_join(
        postings, checkpoint(_find_cross_component_keys(postings, "shingle")), "shingle"
    )
    by_frequency_desc = F.sort_array(
        F.collect_list(F.struct("frequency", "shingle")), asc=False
    )
    remaining = F.col("left")
    size = F.col("n_shingles")
    prefixes = checkpoint(
        shared_postings.groupBy(*node_cols, "digest")
        .agg(by_frequency_desc["shingle"].alias("ordered"))
        .select(*node_cols, F.posexplode("ordered").alias("behind", "shingle"))
        .withColumn("left", F.col("behind") + 1)
        .where(_is_similar(remaining, size, remaining, threshold))
        .select("shingle", F.struct(*node_cols, "left").alias("one"))
    )
    # Keep each shingle's most central component off the probe side to avoid pairing its members.
    main_component = F.max(F.struct("one.pull", "one.component"))["component"].alias(
        "main"
    )
    main_components = checkpoint(prefixes.groupBy("shingle").agg(main_component))
    probes = checkpoint(
        skew_join(prefixes, main_components, "shingle").where("one.component != main")
    )
    max_overlap = F.least("one.left", "other.left")
    return checkpoint(
        skew_join(prefixes.toDF("shingle", "other"), probes, "shingle")
        .where("other.component = main OR other.component < one.component")
        .where(
            _is_similar(
                max_overlap,
                F.col("one.n_shingles"),
                F.col("other.n_shingles"),
                threshold,
            )
        )
        .select(F.col("other.node").alias("a"), F.col("one.node").alias("b"))
        .distinct()
    )


def _find_duplicate_components(
    documents: DataFrame,
    sketches: DataFrame,
    threshold: Fraction,
    hasher: MinHasher,
    materialiser: Materialiser,
) -> DataFrame:
    """Return each `node` connected to a node with a smaller id, along with its `component`."""
    checkpoint = with_file_compaction(materialiser, sketches.count())
    valid_sketches = sketches.where(
        (F.col("n_shingles") > 0) & F.col("node").isNotNull()
    )
    digest_groups = valid_sketches.groupBy("digest").agg(
        F.min("node").alias("b"), F.count("*").alias("n")
    )
    with_canonical = skew_join(
        valid_sketches,
        checkpoint(digest_groups.where(F.col("n") > 1)),
        "digest",
        "left",
    )
    exact_edges = with_canonical.select(F.col("node").alias("a"), "b")
    star_edges = _build_bucket_star_edges(
        with_canonical.where("b IS NULL OR b = node"), hasher, checkpoint
    )

    candidates = checkpoint(
        star_edges.select("node", "centre").distinct().toDF("a", "b")
    )
    texts = skew_join(
        documents,
        checkpoint(_distinct_endpoints(candidates, "doc_id")),
        "doc_id",
        "left_semi",
    )
    shingle_sets = materialiser(
        _compute_sketches(texts.distinct(), hasher, with_shingles=True)
    )
    signature_filter = hasher.may_reach(
        float(threshold), F.col("one.signature"), F.col("other.signature")
    )
    likely_pairs = checkpoint(
        _join_pair_columns(candidates, shingle_sets, "signature")
        .where(signature_filter)
        .select("a", "b")
    )
    components = find_connected_components(
        _confirmed(likely_pairs, shingle_sets, threshold).union(exact_edges), checkpoint
    )

    unresolved = skew_join(
        shingle_sets, _find_unresolved_nodes(star_edges, components, checkpoint), "node"
    )
    prefix_pairs = _prefix_filter_pairs(unresolved, threshold, checkpoint)
    if prefix_pairs.isEmpty():
        return components
    sets_to_verify = skew_join(
        shingle_sets,
        checkpoint(_distinct_endpoints(prefix_pairs, "node")),
        "node",
        "left_semi",
    )
    missed_edges = checkpoint(_confirmed(prefix_pairs, sets_to_verify, threshold))
    return (
        components
        if missed_edges.isEmpty()
        else find_connected_components(missed_edges.union(components), checkpoint)
    )


def near_duplicate_groups(
    documents: DataFrame, threshold: float = 0.8, hasher: MinHasher = MinHasher()
) -> DataFrame:
    """Assign each row to a near-duplicate group: doc_id, n_shingles, component_id and kept.

    `component_id` is the smallest id in the group, and `kept` marks the rows with that id.

    Two documents are linked if the Jaccard similarity of their full shingle sets is at least
    `threshold`. Null and blank texts have no shingles and never match. Rows sharing a `doc_id` are
    versions of one document, and a match on any version links it. Rows with a null id never match
    and are kept with a null component. Other columns are ignored. Empty input gives empty output.
    """
    documents = documents.select("doc_id", "text")
    with workspace() as materialiser:
        sketches = materialiser(_compute_sketches(documents, hasher))
        components = _find_duplicate_components(
            documents, sketches, Fraction(str(threshold)), hasher, materialiser
        )
        return materialize(
            _with_component(sketches.select("node", "n_shingles"), components).select(
                F.col("node").alias("doc_id"),
                "n_shingles",
                F.col("component").alias("component_id"),
                F.col("node").eqNullSafe(F.col("component")).alias("kept"),
            )
        )


def drop_near_duplicates(
    documents: DataFrame, threshold: float = 0.8, hasher: MinHasher = MinHasher()
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, and all rows with a null id.

    Rows are returned unchanged. Ties on id are broken by the lowest content hash.
    """
    groups = near_duplicate_groups(documents, threshold, hasher).dropna(subset="doc_id")
    id_counts = groups.groupBy("doc_id", "kept").count()
    affected_ids = materialize(id_counts.where(~F.col("kept") | (F.col("count") > 1)))
    keyed_rows = documents.select("doc_id", F.struct("*").alias("row"))
    unaffected_rows = skew_join(keyed_rows, affected_ids, "doc_id", "left_anti")
    repeated_ids = affected_ids.where("kept")
    if repeated_ids.isEmpty():
        return unaffected_rows.select("row.*")
    versions = skew_join(keyed_rows, repeated_ids, "doc_id", "left_semi").groupBy(
        "doc_id"
    )
    return unaffected_rows.union(
        versions.agg(F.min_by("row", F.xxhash64(F.to_json("row"))))
    ).select("row.*")
