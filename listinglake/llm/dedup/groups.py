"""Near-duplicate grouping: verify LSH forest candidates, then compute connected components."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listinglake.llm.dedup import crowds
from listinglake.llm.dedup.components import connected_components
from listinglake.llm.dedup.forest import search_forest
from listinglake.llm.dedup.shingles import (
    SKETCH_SCHEMA,
    SKETCH_FIELDS,
    DedupSettings,
    shingle_lists,
    sketch_batch,
)
from listinglake.llm.execution import (
    apply_batch_udf,
    checkpoint_with_metrics,
    sanitized_text,
    with_struct_fields,
)
from listinglake.scale.joins import Lookup, lookup_join


def near_duplicate_groups(
    docs: DataFrame, settings: DedupSettings = DedupSettings()
) -> DataFrame:
    """Group near duplicates, returning (doc_id, n_shingles, component_id, kept) per input row.

    A document's shingle set holds its distinct runs of `settings.width` ASCII-lowercased words; a
    shorter text is one shingle. `component_id` is the smallest id in the connected component, and
    that document is `kept`. Documents with identical sets share one representative in the forest.

    Rows with a null id, null text or no words match nothing and are kept. Rows that share an id
    are treated as one document and get the same component. Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("bigint").alias("id"), "text")
    sketch = apply_batch_udf(
        spark, partial(sketch_batch, settings), SKETCH_SCHEMA, sanitized_text()
    )
    sketches, _ = checkpoint_with_metrics(
        with_struct_fields(texts, sketch, SKETCH_FIELDS).drop("text")
    )

    is_eligible = F.expr("n_shingles > 0 AND id IS NOT NULL")
    id_bounds = [F.min("id").alias("first_id"), F.max("id").alias("last_id")]
    by_fingerprint = sketches.filter(is_eligible).groupBy("fingerprint").agg(*id_bounds)
    exact_duplicates = Lookup(
        by_fingerprint.filter("first_id < last_id").drop("last_id"), ["fingerprint"]
    )
    representative_id = F.when(is_eligible, F.coalesce("first_id", "id")).otherwise(
        F.col("id")
    )
    sketches = exact_duplicates.attach(sketches, "left").withColumn(
        "stand_in", representative_id
    )

    candidates, overflow_ids = search_forest(
        sketches.filter(is_eligible).filter("id = stand_in"), settings
    )
    graph = _verify_candidates(texts, candidates, overflow_ids, settings)
    doc_rows = sketches.selectExpr("id AS doc_id", "n_shingles", "stand_in")
    return graph.label(doc_rows, "stand_in", "component_id").selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id <=> component_id AS kept"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: DedupSettings = DedupSettings()
) -> DataFrame:
    """Return one row for each group's kept document plus all null-id rows, with all columns."""
    groups = near_duplicate_groups(docs, settings).filter("doc_id IS NOT NULL")
    duplicate_counts = (
        groups.groupBy("doc_id", "kept").count().filter("NOT kept OR count > 1")
    )
    duplicates, metrics = checkpoint_with_metrics(
        duplicate_counts, repeated="int(kept)"
    )
    deduped = Lookup(duplicates.select("doc_id"), ["doc_id"], stored=True).attach(
        docs, "left_anti"
    )
    if metrics["repeated"]:
        repeated = lookup_join(docs, duplicates.filter("kept"), ["doc_id"], "left_semi")
        deduped = deduped.unionByName(repeated.dropDuplicates(["doc_id"]))
    return deduped.select(*(f"`{name}`" for name in docs.columns))


class _ComponentGraph:
    """Connected components of the edges verified so far."""

    def __init__(self):
        self._components: Lookup | None = None

    def add(self, edges: DataFrame) -> None:
        edges, metrics = checkpoint_with_metrics(edges.select("id", "other"))
        edge_count = metrics["rows"]
        if not edge_count:
            return
        if self._components:
            edges = edges.union(self._components.rows)
            edge_count = edge_count + self._components.count
        components = connected_components(edges, edge_count).toDF("node", "smallest")
        self._components = Lookup(components, ["node"], stored=True)

    def label(self, df: DataFrame, id_column: str, output_column: str) -> DataFrame:
        """Add `output_column` with the component id of each row's `id_column`."""
        if not self._components:
            return df.withColumn(output_column, F.col(id_column))
        joined = self._components.attach(
            df.withColumn("node", F.col(id_column)), "left"
        )
        return joined.withColumn(output_column, F.coalesce("smallest", id_column)).drop(
            "node", "smallest"
        )

    def still_apart(self, pairs: DataFrame) -> DataFrame:
        labelled = self.label(self.label(pairs, "id", "one"), "other", "two")
        return labelled.filter("one != two").select("id", "other").distinct()


def _verify_candidates(
    texts: DataFrame,
    candidates: DataFrame,
    overflow_ids: DataFrame,
    settings: DedupSettings,
) -> _ComponentGraph:
    """Verify candidates against their full shingle sets, skipping pairs already connected.

    Two edges per document connect most groups, so comparisons scale with group size rather than
    pair count. Shingles are recomputed only for documents in a candidate pair or overflowing leaf.
    """
    candidate_ids = candidates.selectExpr(
        "explode(array(id, other)) AS id", "false AS crowded"
    )
    required_ids = candidate_ids.union(overflow_ids.selectExpr("id", "true")).groupBy(
        "id"
    )
    texts = lookup_join(
        texts, required_ids.agg(F.max("crowded").alias("crowded")), ["id"]
    )
    shingle_func = partial(shingle_lists, settings)
    shingles = apply_batch_udf(
        texts.sparkSession, shingle_func, "array<bigint>", sanitized_text()
    )
    sets_df = texts.select("id", "crowded", shingles.alias("shingles"))
    sets_df, metrics = checkpoint_with_metrics(
        sets_df, in_crowds="if(crowded, size(shingles), 0)"
    )

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        other_sets_df = sets_df.selectExpr("id AS other", "shingles AS others")
        joined = pairs.join(sets_df, "id").join(other_sets_df, "other")
        return joined.filter(settings.are_linked("shingles", "others"))

    graph = _ComponentGraph()
    top_candidates = F.expr(
        "array_distinct(array(min(other), max_by(other, (trees, other)))) AS two"
    )
    initial_pairs = (
        candidates.groupBy("id")
        .agg(top_candidates)
        .selectExpr("id", "explode(two) AS other")
    )
    graph.add(verify_pairs(initial_pairs))

    prefixes = crowds.build_prefix_index(
        sets_df.filter("crowded"), metrics["in_crowds"], settings
    )
    all_pairs = candidates.select("id", "other").union(
        crowds.hub_pairs(prefixes, settings)
    )
    unconnected_pairs, metrics = checkpoint_with_metrics(graph.still_apart(all_pairs))
    if metrics["rows"]:
        graph.add(verify_pairs(unconnected_pairs))

    missing_edges = crowds.find_missing_edges(
        graph.label(prefixes, "id", "component"), sets_df, settings
    )
    if missing_edges is not None:
        graph.add(missing_edges)
    return graph
