"""Random forest price model: training, scoring, saving and loading."""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from functools import cached_property, partial
from itertools import islice
from threading import Lock

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listinglake.ml import growing
from listinglake.ml.features import MODEL_FEATURES, SEED, PlaceCodes, assemble_features
from listinglake.ml.trees import (
    LEAF_THRESHOLD,
    Tree,
    bin_features,
    distinct_vectors,
    to_feature_matrix,
)
from listinglake.scale.parallelism import run_concurrently
from listinglake.scale.workers import distribute_package

# Each task emits a partial result for every upper tree node, regardless of its row count. So use
# only enough partitions for the tree groups together to saturate the cluster, and cap task size.
ROWS_PER_TASK = 250_000
CORES_PER_PARTITION = 4
MIN_PARTITIONS = 2

# Trees are finished, broadcast and loaded in groups of at most this size, which bounds executor
# disk usage and the size of each transfer.
TREES_PER_GROUP = 13
TASKS_PER_CORE = 1.5

# Approximate scoring batch size. Rows with the same bin vector share one prediction.
ROWS_SCORED_AT_ONCE = 500_000
# Maximum number of predictions a task caches for later batches.
ESTIMATES_KEPT = 1_000_000


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. `max_ranges` is the maximum number of bins per feature.

    Distinguishing individual cities or districts requires one bin for each.
    """

    trees: int = 100
    max_depth: int = 15
    min_leaf_rows: int = 2
    max_ranges: int = 32
    seed: int = SEED

    def shape(self) -> growing.TreeParams:
        if min(self.trees, self.min_leaf_rows) < 1 or self.max_depth < 0:
            raise ValueError(
                "A forest needs a tree, a row per leaf and a depth of 0 or more"
            )
        if not 2 <= self.max_ranges <= LEAF_THRESHOLD:
            raise ValueError(f"max_ranges must be between 2 and {LEAF_THRESHOLD}")
        return growing.TreeParams(
            len(MODEL_FEATURES), self.max_ranges, self.max_depth, self.min_leaf_rows
        )

    def groves(self) -> list[RandomForestRegressor]:
        """Return MLlib parameters for each tree group, with seeds derived from the forest seed."""
        num_groups = math.ceil(self.trees / TREES_PER_GROUP)
        return [
            RandomForestRegressor(
                labelCol="price",
                numTrees=len(range(index, self.trees, num_groups)),
                maxDepth=self.max_depth,
                minInstancesPerNode=self.min_leaf_rows,
                maxBins=self.max_ranges,
                featureSubsetStrategy="all",
                seed=self.seed + (index << 32),
            )
            for index in range(num_groups)
        ]


@dataclass(frozen=True)
class TrainingSet:
    """Feature vectors and prices, partitioned so the same rows and core count give the same forest.

    Training reads `partitions`, which stores `vectors` as packed arrays.
    """

    vectors: DataFrame
    partitions: DataFrame
    count: int
    tasks: int
    codes: PlaceCodes
    lowest_price: float
    mean_price: float
    highest_price: float
    _drawn: dict = field(default_factory=dict, init=False, repr=False, compare=False)
    _lock: Lock = field(default_factory=Lock, init=False, repr=False, compare=False)

    @classmethod
    def of(cls, df: DataFrame, codes: PlaceCodes | None = None) -> "TrainingSet":
        """Build a training set from rows with unique ids, fitting `codes` on `df` if omitted."""
        distribute_package(df.sparkSession)
        codes = codes or PlaceCodes.fit(df)
        summary = df.selectExpr("count(*)", "min(price)", "avg(price)", "max(price)")
        row_count, *price_stats = summary.first()
        cores = df.sparkSession.sparkContext.defaultParallelism
        target_partitions = max(row_count / ROWS_PER_TASK, cores / CORES_PER_PARTITION)
        num_partitions = max(math.ceil(target_partitions), MIN_PARTITIONS)
        # Bootstrap sampling depends on row position, so partition and sort by id for determinism.
        vectors = (
            assemble_features(df, codes)
            .selectExpr("id", "features", "double(price) AS price")
            .repartition(num_partitions, "id")
            .sortWithinPartitions("id")
            .drop("id")
        )
        partitions = growing.pack_partitions(vectors, len(MODEL_FEATURES))
        return cls(vectors, partitions, row_count, num_partitions, codes, *price_stats)

    def drawn(
        self, shape: growing.TreeParams, seeds: list[tuple[int, int]]
    ) -> tuple[list[np.ndarray], DataFrame]:
        """Return the split points and bootstrap-sampled blocks, cached by bin count and seeds."""
        cache_key = (shape.ranges, *seeds)
        with self._lock:
            if cache_key not in self._drawn:
                points = growing.find_split_points(self.partitions, shape)
                merge = self.count > ROWS_PER_TASK
                blocks = growing.pack_blocks(
                    self.partitions, points, seeds, self.tasks, merge
                )
                self._drawn[cache_key] = points, blocks
            return self._drawn[cache_key]

    def fits_at_once(self) -> int:
        """Return how many concurrent fits saturate the cores, plus one to cover idle time.

        Each fit shuffles its own samples.
        """
        cores = self.vectors.sparkSession.sparkContext.defaultParallelism
        return math.ceil(TASKS_PER_CORE * cores / self.tasks) + 1


@dataclass(frozen=True)
class TreeGroup:
    """A subset of a forest's trees that is broadcast as a unit."""

    trees: list[Tree]

    @cached_property
    def shared(self) -> Broadcast:
        """The trees as a broadcast variable, created once and reused across plans and batches."""
        return SparkSession.active().sparkContext.broadcast(self.trees)


@dataclass(frozen=True)
class PriceModel:
    """A fitted forest with its training data's split points, location codes and price range."""

    groves: list[TreeGroup]
    split_points: list[np.ndarray]
    codes: PlaceCodes
    lowest_price: float
    highest_price: float

    def predict_prices(self, df: DataFrame, name: str = "predicted_price") -> DataFrame:
        """Add the trees' mean prediction to a batch or streaming DataFrame in one shuffle-free pass.

        The trees are broadcast; their size is bounded by tree count and depth, not data volume.
        """
        distribute_package(df.sparkSession)
        broadcasts = [group.shared for group in self.groves]
        split_points = self.split_points
        depths = [tree.depth() for tree in self._trees()]

        def predict_binned(bins: np.ndarray) -> np.ndarray:
            trees = zip(
                (tree for broadcast in broadcasts for tree in broadcast.value), depths
            )
            total = sum(
                tree.prices.take(tree.leaves_of(bins, depth)) for tree, depth in trees
            )
            return total / len(depths)

        def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            matrices = (
                to_feature_matrix(features, len(split_points)) for features in batches
            )
            binned = _coalesce_batches(
                bin_features(matrix, split_points) for matrix in matrices
            )
            yield from map(pa.array, _predict_with_cache(binned, predict_binned))

        mean = F.arrow_udf(predict_batches, "double")("features")
        # Clamp to the training price range, since rounding could push the mean outside it.
        prediction = F.least(
            F.greatest(mean, F.lit(self.lowest_price)), F.lit(self.highest_price)
        )
        return assemble_features(df, self.codes).select(
            *df.columns, prediction.alias(name)
        )

    def feature_importance(self) -> dict[str, float]:
        """Return each feature's share of the squared error reduction; all 0 if no tree splits."""
        scores = sum(tree.gains / (tree.gains.sum() or 1) for tree in self._trees())
        return dict(zip(MODEL_FEATURES, (scores / (scores.sum() or 1)).tolist()))

    def most_split_points(self, spark: SparkSession) -> int:
        """Return the maximum number of distinct split points any tree uses for a single feature."""

        def count_split_points(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for tree in (
                Tree.unpack(row) for batch in batches for row in batch.to_pylist()
            ):
                splits = np.stack([tree.inputs, tree.cuts])[
                    :, tree.cuts != LEAF_THRESHOLD
                ]
                feature_ids, _ = np.unique(splits, axis=1)
                yield pa.record_batch({"points": np.bincount(feature_ids, minlength=1)})

        counts_df = self._tree_rows(spark).mapInArrow(
            count_split_points, "points bigint"
        )
        return counts_df.agg(F.max("points")).first()[0]

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory. The summary is written last as a completion marker."""
        save_trees = partial(
            self._tree_rows(spark).write.parquet, f"{path}/trees", partitionBy="grove"
        )
        run_concurrently(spark, partial(self.codes.save, f"{path}/codes"), save_trees)
        spark.range(1, numPartitions=1).select(
            F.lit(len(self.groves)).alias("groves"),
            F.array(*(F.lit(points.tobytes()) for points in self.split_points)).alias(
                "split_points"
            ),
            F.lit(self.lowest_price).alias("lowest_price"),
            F.lit(self.highest_price).alias("highest_price"),
        ).write.parquet(f"{path}/summary")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PriceModel":
        """Load a saved model, one tree group at a time."""
        schema = "groves int, split_points array<binary>, lowest_price double, highest_price double"
        num_groups, points, *price_range = (
            spark.read.schema(schema).parquet(f"{path}/summary").first()
        )
        if points is None:
            raise ValueError(
                f"{path} holds a model in MLlib's format; train and save it again"
            )

        def read_group(group_id: int) -> TreeGroup:
            reader = spark.read.schema(f"tree bigint, {growing.TREE_SCHEMA}")
            rows = reader.parquet(f"{path}/trees/grove={group_id}").collect()
            return TreeGroup([Tree.unpack(row.asDict()) for row in sorted(rows)])

        groups = list(map(read_group, range(num_groups)))
        codes = PlaceCodes.load(spark, f"{path}/codes")
        return cls(groups, list(map(np.frombuffer, points)), codes, *price_range)

    def _trees(self) -> list[Tree]:
        return [tree for group in self.groves for tree in group.trees]

    def _tree_rows(self, spark: SparkSession) -> DataFrame:
        """Return one row per tree, serialized on the executors from the broadcast tree groups."""
        distribute_package(spark)
        broadcasts = [group.shared for group in self.groves]

        def pack_trees(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for group_id in (
                index for batch in batches for index in batch["id"].to_pylist()
            ):
                for tree_id, tree in enumerate(broadcasts[group_id].value):
                    yield growing.packed(
                        [dict(grove=group_id, tree=tree_id) | tree._asdict()]
                    )

        group_ids = spark.range(len(broadcasts), numPartitions=len(broadcasts))
        return group_ids.mapInArrow(
            pack_trees, f"grove bigint, tree bigint, {growing.TREE_SCHEMA}"
        )


def train_price_model(
    train_set: TrainingSet, settings: ForestSettings = ForestSettings()
) -> PriceModel:
    """Train a random forest regressor on price. Each tree bootstraps from the full training set."""
    spark = train_set.vectors.sparkSession
    shape = settings.shape()
    distribute_package(spark)
    group_sizes = {
        group.getSeed() % (1 << 64): group.getNumTrees() for group in settings.groves()
    }
    seeds = [
        (tree_id, seed) for seed, size in group_sizes.items() for tree_id in range(size)
    ]
    points, blocks = train_set.drawn(shape, seeds)
    partial_trees = iter(growing.grow_partial_trees(blocks, len(seeds), shape))
    concurrency = min(train_set.fits_at_once(), len(group_sizes))
    cores = math.ceil(
        TASKS_PER_CORE * spark.sparkContext.defaultParallelism / concurrency
    )
    finish = partial(growing.finish_trees, blocks, shape=shape, cores=cores)
    jobs = [
        partial(finish, list(islice(partial_trees, size)))
        for size in group_sizes.values()
    ]
    groups = list(map(TreeGroup, run_concurrently(spark, *jobs, at_once=concurrency)))
    return PriceModel(
        groups, points, train_set.codes, train_set.lowest_price, train_set.highest_price
    )


def _coalesce_batches(batches: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate batches of binned features until they reach `ROWS_SCORED_AT_ONCE` rows."""
    buffer, row_count = [], 0
    for bins in batches:
        buffer.append(bins)
        row_count += bins.shape[1]
        if row_count >= ROWS_SCORED_AT_ONCE:
            yield np.hstack(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield np.hstack(buffer)


def _predict_with_cache(
    batches: Iterable[np.ndarray], predict_fn: Callable[[np.ndarray], np.ndarray]
) -> Iterator[np.ndarray]:
    """Yield predictions for each batch, calling `predict_fn` only on uncached bin vectors."""
    cached_bins, cached_predictions = [], np.empty(0)
    for batch in batches:
        bins, order, entries = distinct_vectors(np.hstack([*cached_bins, batch]))
        inverse = np.empty_like(entries)
        inverse[order] = entries
        cached_idx, batch_idx = np.split(inverse, [len(cached_predictions)])
        predictions = np.empty(bins.shape[1])
        is_cache_miss = np.ones(bins.shape[1], bool)
        predictions[cached_idx], is_cache_miss[cached_idx] = cached_predictions, False
        predictions[is_cache_miss] = predict_fn(bins.compress(is_cache_miss, axis=1))
        yield predictions[batch_idx]
        if len(predictions) <= ESTIMATES_KEPT:
            cached_bins = [bins]
            cached_predictions = predictions
