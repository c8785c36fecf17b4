"""A forest of random-projection spill trees, built a few levels per shuffle.

Each level of each tree has a random hyperplane through the origin. A vector is assigned to the side
it lies on, or to both sides if it is within a margin of the plane. The planes are data-independent,
so the collision probability of a similar pair is known and determines the number of trees.

A branch is split until it is small, or so dense that most of its pairs are similar anyway.
"""

import math
from dataclasses import dataclass
from functools import reduce
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timepoint.llm.arrays import make_struct_array
from timepoint.llm.groups import with_group_aggregates
from timepoint.storage.workspace import materialize_with_metrics, materialize

# Spill margin as a fraction of the maximum distance between similar vectors. A wider margin needs
# fewer trees but replicates more vectors per tree; the total cost is lowest near this value.
_MARGIN = 0.25

# Number of extra projections used to estimate a branch's variance.
_PROBES = 8

# Minimum and maximum number of levels to descend per shuffle.
_FEWEST_LEVELS, _MOST_LEVELS = 3, 6


@dataclass(frozen=True)
class ProjectionForest:
    """Trees in which vectors with similarity >= ``cosine`` share a leaf with probability ``recall``.

    This holds even for a pair that descends all ``max_depth`` levels; most stop much earlier.
    """

    cosine: float
    recall: float = 0.99
    leaf_size: int = 512
    max_depth: int = 30
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.cosine <= 1 and 0 < self.recall < 1 and 0 < self.max_depth < 64
        ):
            raise ValueError(
                "need cosine in (0, 1], recall in (0, 1) and a depth from 1 to 63"
            )

    @property
    def reach(self) -> float:
        """The maximum Euclidean distance between unit vectors that meet the cosine threshold."""
        return math.sqrt(2 - 2 * self.cosine)

    @property
    def trees(self) -> int:
        """The number of trees needed to reach the target recall.

        A level separates a pair if the projection of its midpoint falls in an interval whose width
        is the pair's projected distance minus two margins. The projections of the midpoint and of
        the difference are independent and normally distributed.
        """
        normal, gap = NormalDist(), 2 * _MARGIN
        expected_width = (
            2 * self.reach * (normal.pdf(gap) - gap * (1 - normal.cdf(gap)))
        )
        split_prob = expected_width * NormalDist(
            0, math.sqrt((1 + self.cosine) / 2)
        ).pdf(0)
        miss_prob = 1 - (1 - split_prob) ** self.max_depth
        return math.ceil(math.log(1 - self.recall, miss_prob)) if miss_prob else 1

    def leaves(self, vectors: DataFrame) -> DataFrame:
        """Assign nodes to leaves, returning a row per ``node`` and ``leaf`` (``size`` and ``id``).

        ``vectors`` has ``node``, a ``unit`` vector and ``scope``. Each scope gets separate trees.
        """
        routes = vectors.select(
            "node", "scope", self._routes(F.col("unit")).alias("routes")
        )
        frontier = routes.select(
            "node",
            "scope",
            "routes.probes",
            F.posexplode("routes.trees").alias("tree", "route"),
        )
        frontier = materialize(
            frontier.selectExpr(
                "node", "probes", "route", "xxhash64(scope, tree) AS id", "0 AS depth"
            )
        )
        variance = (
            sum(F.var_pop(F.col("probes")[probe]) for probe in range(_PROBES)) / _PROBES
        )
        should_split = (
            (F.col("size") > self.leaf_size)
            & (2 * F.col("spread") > self.reach**2)
            & (F.col("depth") < self.max_depth)
        )
        leaf_dfs = []
        while True:
            branches = with_group_aggregates(
                frontier, ["id"], "node", size=F.count("*"), spread=variance
            )
            branches, metrics = materialize_with_metrics(
                branches.withColumn("splits", should_split).drop("spread"),
                goes_on=F.max("splits"),
            )
            leaf_dfs.append(
                branches.filter("NOT splits").selectExpr(
                    "node", "struct(size, id) AS leaf"
                )
            )
            if not metrics["goes_on"]:
                return reduce(DataFrame.union, leaf_dfs)
            frontier = self._descend(branches.filter("splits"))

    def _descend(self, branches: DataFrame) -> DataFrame:
        """Descend the estimated levels needed to reach leaf size, replicating spilled vectors."""
        target_levels = F.ceil(F.log2(2 * F.col("size") / self.leaf_size)).cast("int")
        max_levels = F.least(F.lit(_MOST_LEVELS), self.max_depth - F.col("depth"))
        paths = F.expr(
            "filter(sequence(0, all_levels), path -> 0 = (all_levels"
            " & (path ^ shiftright(route.sides, depth)) & ~shiftright(route.spills, depth)))"
        )
        return (
            branches.withColumn(
                "levels",
                F.least(F.greatest(target_levels, F.lit(_FEWEST_LEVELS)), max_levels),
            )
            .withColumn("all_levels", F.expr("shiftleft(1, levels) - 1"))
            .withColumn("path", F.explode(paths))
            .selectExpr(
                "node",
                "probes",
                "route",
                "xxhash64(id, path) AS id",
                "depth + levels AS depth",
            )
        )

    def _routes(self, unit_vector: Column) -> Column:
        """Compute per-tree bitmasks of the vector's side at each level and whether it spills."""
        num_trees = self.trees
        depth = self.max_depth
        margin = _MARGIN * self.reach
        seed = self.seed

        @F.arrow_udf(
            "probes array<float>, trees array<struct<sides: bigint, spills: bigint>>"
        )
        def project(vectors: pa.Array) -> pa.Array:
            projections = np.empty((len(vectors), _PROBES + num_trees * depth))
            dimensions = pc.list_value_length(vectors).to_numpy()
            for dimension in np.unique(dimensions):
                mask = dimensions == dimension
                planes = np.random.default_rng(seed).normal(
                    size=(dimension, projections.shape[1])
                )
                matrix = (
                    vectors.filter(mask).flatten().to_numpy().reshape(-1, dimension)
                )
                projections[mask] = matrix @ planes
            levels = projections[:, _PROBES:].reshape(-1, depth)
            bits = 1 << np.arange(depth)
            routes = make_struct_array(
                sides=(levels > 0) @ bits, spills=(abs(levels) <= margin) @ bits
            )
            probes = projections[:, :_PROBES].astype(np.float32).ravel()
            offsets = np.arange(len(vectors) + 1, dtype=np.int32)
            return make_struct_array(
                probes=pa.ListArray.from_arrays(offsets * _PROBES, probes),
                trees=pa.ListArray.from_arrays(offsets * num_trees, routes),
            )

        return project(unit_vector)
