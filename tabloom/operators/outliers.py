"""Outlier detection using the interquartile range (IQR) and the local outlier factor (LOF)."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabloom.functions.sql import column, literal, number
from tabloom.operators.neighbours import NeighbourIndex, explode_neighbours
from tabloom.operators.order_statistics import exact_quantiles
from tabloom.operators.profile import IQR_MULTIPLIER
from tabloom.runtime import materialize
from tabloom.stages import Fitted, Learner

OUTLIER_FACTOR_THRESHOLD = 1.5
# Keeps the local reachability density finite for duplicate points.
MIN_MEAN_REACHABILITY = 1e-10


def _within_bounds_sql(name: str, low: float | None, high: float | None) -> str:
    return f"ifnull({number(name)} BETWEEN {literal(low)} AND {literal(high)}, false)"


def _within_all_bounds_sql(bounds: Mapping[str, Sequence]) -> str:
    return (
        " AND ".join(
            _within_bounds_sql(name, *limits) for name, limits in bounds.items()
        )
        or "true"
    )


@dataclass
class OutlierBounds(Fitted):
    """Inclusive bounds per column. ``transform`` keeps rows within all bounds; missing values are out of bounds."""

    bounds: dict[str, list[float | None]]

    def inside(self) -> Column:
        """Return a predicate that is true for rows within all bounds."""
        return F.expr(_within_all_bounds_sql(self.bounds))

    def dropped_by(self) -> Column:
        """Return the name of each row's first out-of-bounds column, or null if there is none."""
        cases = (
            f"WHEN NOT {_within_bounds_sql(name, *limits)} THEN {literal(name)}"
            for name, limits in self.bounds.items()
        )
        return F.expr(f"CASE {' '.join(cases)} END")

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.filter(self.inside())


@dataclass
class QuartileFilter(Learner):
    """Fit outlier bounds ``reach`` IQRs beyond the exact quartiles. ``wider`` overrides this multiplier per column.

    If ``sequential``, each column's quartiles are computed on the rows within the preceding columns' bounds. Set
    ``upper_anchor`` to ``"q1"`` for a tighter upper bound measured from the first quartile. The input is read once.
    """

    columns: Sequence[str]
    reach: float = IQR_MULTIPLIER
    wider: Mapping[str, float] = field(default_factory=dict)
    upper_anchor: str = "q3"
    sequential: bool = True

    def _fit(self, df: DataFrame) -> OutlierBounds:
        bounds = {}
        values = df.select(*map(column, self.columns))
        if self.sequential and len(self.columns) > 1:
            values = materialize(values)
        for names in (
            [[name] for name in self.columns] if self.sequential else [self.columns]
        ):
            inliers = values.filter(_within_all_bounds_sql(bounds))
            expressions = {name: number(name) for name in names}
            for name, (q1, q3) in exact_quantiles(
                inliers, expressions, (0.25, 0.75)
            ).items():
                bounds[name] = (
                    [None, None] if q1 is None else self._fences(name, q1, q3)
                )
        return OutlierBounds(bounds)

    def _fences(self, name: str, q1: float, q3: float) -> list[float]:
        margin = self.wider.get(name, self.reach) * (q3 - q1)
        return [q1 - margin, {"q1": q1, "q3": q3}[self.upper_anchor] + margin]


def with_outlier_factor(
    df: DataFrame, k: int, key: str = "id", threshold: float = OUTLIER_FACTOR_THRESHOLD
) -> DataFrame:
    """Add the local ``outlier_factor`` of ``features`` (Breunig et al., 2000) and an ``is_outlier`` flag.

    Rows are flagged if their factor exceeds ``threshold``. A row with more than ``k`` duplicates has the same density
    as its neighbours, so its factor is 1. Excess duplicates are excluded from the neighbour graph to avoid join skew.
    """
    index = NeighbourIndex.build(df, k, key)
    neighbours = materialize(index.search(index.candidates))
    edges = explode_neighbours(neighbours)
    k_distances = neighbours.selectExpr(
        "id AS neighbour_id", "sqrt(array_max(neighbours.squared)) AS k_distance"
    )
    density = F.expr(
        f"1 / (avg(greatest(distance, k_distance)) + {literal(MIN_MEAN_REACHABILITY)}) AS density"
    )
    densities = materialize(
        edges.join(k_distances, "neighbour_id").groupBy("id").agg(density)
    )
    neighbour_densities = (
        edges.join(densities.withColumnRenamed("id", "neighbour_id"), "neighbour_id")
        .groupBy("id")
        .agg(F.avg("density").alias("around"))
    )
    factors = neighbour_densities.join(densities, "id").select(
        F.col("id").alias(key), F.expr("around / density AS outlier_factor")
    )
    factor = F.coalesce(
        "outlier_factor", F.lit(1.0 if index.n_candidates > 1 else None)
    )
    return df.join(factors, key, "left").withColumns(
        {"outlier_factor": factor, "is_outlier": (factor > threshold).eqNullSafe(True)}
    )
