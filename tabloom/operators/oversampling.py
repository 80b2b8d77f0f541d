"""Synthetic minority oversampling for a DataFrame with ``features`` and a 0/1 label.

Each method returns one row per sample with its ``parent_id``, ``neighbour_id``, the interpolation ``fraction`` between
them, its ``features`` and the minority label. Random draws are keyed, so the same input and seed give the same samples.
"""

from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabloom.functions.arrays import FEATURES, SCORE
from tabloom.functions.draws import DEFAULT_SEED, keyed_index, keyed_uniform
from tabloom.functions.sql import column, quote
from tabloom.models.linear import SupportVectorClassifier
from tabloom.operators.joins import Lookup
from tabloom.operators.neighbours import NeighbourIndex
from tabloom.operators.ranking import with_position
from tabloom.runtime import run_concurrently, materialize, get_shuffle_partitions

SAMPLES_PER_RUN = 4_096
# Maximum extrapolation beyond a parent in a safe region, as a fraction of the distance to its neighbour.
EXTRAPOLATION_STEP = 0.5


class _MinorityClass(NamedTuple):
    label: str
    value: int
    rows: DataFrame
    shortfall: int


def _materialize_points(df: DataFrame, key: str, label: str) -> DataFrame:
    return materialize(
        df.select(column(key).cast("bigint").alias("id"), FEATURES, column(label))
    )


def _find_minority_class(points: DataFrame, label: str, ratio: float) -> _MinorityClass:
    """Find the minority class and the number of samples it needs to reach ``ratio`` times the majority count.

    The shortfall is 0 if there are fewer than two minority rows to interpolate between.
    """
    counts = points.selectExpr(
        f"count_if({quote(label)} = 0)", f"count_if({quote(label)} = 1)"
    ).first()
    minority_value = int(counts[1] <= counts[0])
    shortfall = (
        max(0, int(Fraction(str(ratio)) * max(counts)) - min(counts))
        if min(counts) > 1
        else 0
    )
    return _MinorityClass(
        label,
        minority_value,
        points.filter(column(label) == minority_value).drop(label),
        shortfall,
    )


def _count_majority_neighbours(
    points: DataFrame, minority: _MinorityClass, queries: DataFrame, k: int
) -> DataFrame:
    """Count the majority rows among each query's ``k`` nearest neighbours of either class, as ``n_majority``."""
    neighbours = NeighbourIndex.build(
        points, k, mark=column(minority.label) != minority.value
    ).search(queries)
    return materialize(
        neighbours.selectExpr(
            "id AS parent_id",
            "size(array_remove(neighbours.mark, false)) AS n_majority",
        )
    )


def _find_candidate_parents(minority: _MinorityClass, k: int) -> DataFrame:
    """Return each minority row with the ids of its ``k`` nearest minority neighbours in ``nearest``."""
    neighbours = NeighbourIndex.build(minority.rows, k).search(minority.rows)
    # Force a sort-merge join: Spark's size estimates ignore array length, so neither side is safe to broadcast.
    parents = minority.rows.join(neighbours.hint("merge"), "id").select(
        "id", FEATURES, "neighbours.id"
    )
    return materialize(parents.toDF("parent_id", "origin", "nearest"))


def _sample_parents(parents: DataFrame, n_samples: int, seed: int) -> DataFrame:
    """Sample parents uniformly with replacement, numbering the results with a 1-based ``sample_no``."""
    parent_lookup = Lookup.of(with_position(parents, ["parent_id"]), "position")
    sample_ids = parents.sparkSession.range(
        1, n_samples + 1 if parent_lookup.n_rows else 1
    ).toDF("sample_no")
    samples = sample_ids.withColumn(
        "position",
        keyed_index(["sample_no"], seed, "parent", max(parent_lookup.n_rows, 1)),
    )
    return parent_lookup.attach(samples, ["sample_no"])


def _interpolate(
    samples: DataFrame,
    minority: _MinorityClass,
    seed: int,
    step_size: Column | float = 1.0,
) -> DataFrame:
    """Generate each sample's features on the line through its parent and a randomly chosen neighbour."""
    sample_key = ["parent_id", "sample_no"]
    pairs = samples.withColumns(
        {
            "neighbour_id": F.col("nearest")[
                keyed_index(sample_key, seed, "neighbour", F.size("nearest"))
            ],
            "fraction": keyed_uniform(sample_key, seed, "fraction") * step_size,
        }
    )
    neighbour_lookup = Lookup.of(
        minority.rows.toDF("neighbour_id", "end"), "neighbour_id"
    )
    return neighbour_lookup.attach(pairs.drop("nearest"), sample_key).withColumns(
        {
            FEATURES: F.expr(
                "zip_with(origin, `end`, (a, b) -> a + fraction * (b - a))"
            ),
            minority.label: F.lit(minority.value),
        }
    )


def smote(
    df: DataFrame,
    label: str,
    key: str = "id",
    k: int = 10,
    ratio: float = 1.0,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Interpolate between random minority rows and their ``k`` nearest minority neighbours (Chawla et al., 2002)."""
    minority = _find_minority_class(_materialize_points(df, key, label), label, ratio)
    parents = _find_candidate_parents(minority, k)
    samples = _interpolate(
        _sample_parents(parents, minority.shortfall, seed), minority, seed
    )
    return samples.select(
        "sample_no", "parent_id", "neighbour_id", "fraction", FEATURES, column(label)
    )


def borderline_smote(
    df: DataFrame,
    label: str,
    key: str = "id",
    k: int = 10,
    m: int = 10,
    ratio: float = 1.0,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate samples from the minority support vectors of a linear classifier (Nguyen et al., 2011).

    A support vector is skipped as noise if all its ``m`` nearest neighbours are majority rows. If at least half are,
    samples are interpolated towards one of its ``k`` nearest minority neighbours. Otherwise they are extrapolated away
    from that neighbour to expand the minority region.
    """
    points = _materialize_points(df, key, label)
    minority = _find_minority_class(points, label, ratio)

    def find_borderline_rows():
        scored = SupportVectorClassifier(label).fit(points).transform(minority.rows)
        support_vectors = scored.filter(
            F.col(SCORE) * (2 * minority.value - 1) <= 1
        ).drop(SCORE)
        return _count_majority_neighbours(points, minority, support_vectors, m).filter(
            f"n_majority < {m}"
        )

    borderline, parents = run_concurrently(
        df.sparkSession,
        find_borderline_rows,
        lambda: _find_candidate_parents(minority, k),
    )
    step_size = F.when(F.col("n_majority") * 2 >= m, 1.0).otherwise(-EXTRAPOLATION_STEP)
    sampled_parents = _sample_parents(
        parents.join(borderline, "parent_id"), minority.shortfall, seed
    )
    samples = _interpolate(sampled_parents, minority, seed, step_size)
    return samples.select(
        "sample_no",
        "parent_id",
        "n_majority",
        "neighbour_id",
        "fraction",
        FEATURES,
        column(label),
    )


def adasyn(
    df: DataFrame,
    label: str,
    key: str = "id",
    k: int = 5,
    ratio: float = 1.0,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate synthetic samples with ADASYN (He et al., 2008).

    Each minority row is allocated samples in proportion to the number of majority rows among its ``k`` nearest
    neighbours. ``sample_no`` starts at 1 for each parent.
    """
    points = _materialize_points(df, key, label)
    minority = _find_minority_class(points, label, ratio)
    majority_counts, parents = run_concurrently(
        df.sparkSession,
        lambda: _count_majority_neighbours(points, minority, minority.rows, k),
        lambda: _find_candidate_parents(minority, k),
    )
    total = majority_counts.agg(F.sum("n_majority")).first()[0]
    quotas = [
        round(Fraction(minority.shortfall * count, total)) if total else 0
        for count in range(k + 1)
    ]
    parent_quotas = majority_counts.selectExpr(
        "*", f"bigint(array({', '.join(map(str, quotas))})[n_majority]) AS quota"
    )
    # One parent may account for a large share of the samples, so split quotas into bounded chunks to avoid skew.
    chunks = parents.join(parent_quotas.filter("quota > 0"), "parent_id").selectExpr(
        "*", f"explode(sequence(1L, quota, {SAMPLES_PER_RUN})) AS run_start"
    )
    numbered_samples = chunks.repartition(
        get_shuffle_partitions(df.sparkSession), "parent_id", "run_start"
    ).selectExpr(
        "*",
        f"explode(sequence(run_start, least(quota, run_start + {SAMPLES_PER_RUN - 1}))) AS sample_no",
    )
    samples = _interpolate(numbered_samples, minority, seed)
    return samples.select(
        "parent_id", "sample_no", "neighbour_id", "fraction", FEATURES, column(label)
    )


def append_synthetic_samples(
    df: DataFrame, samples: DataFrame, label: str, key: str = "id"
) -> DataFrame:
    """Union the original rows with the synthetic samples, adding an ``is_synthetic`` flag.

    Each sample inherits its parent's key, so splitting by key keeps both in the same split. Original rows have a
    ``sample_no`` of 0, so (``key``, ``sample_no``) is a unique composite key.
    """
    shared_cols = [FEATURES, quote(label)]
    originals = df.selectExpr(
        quote(key), "0L AS sample_no", *shared_cols, "false AS is_synthetic"
    )
    return originals.union(
        samples.selectExpr("parent_id", "sample_no", *shared_cols, "true")
    )


def class_balance(balanced_df: DataFrame, label: str) -> DataFrame:
    """Return row counts and class proportions ``before`` and ``after`` oversampling."""
    stage_filters = {"before": "NOT is_synthetic", "after": "true"}
    structs_sql = ", ".join(
        f"named_struct('stage', '{stage}', 'n_rows', count_if({predicate}), "
        f"'negative_share', avg(1 - {quote(label)}) FILTER (WHERE {predicate}), "
        f"'positive_share', avg({quote(label)}) FILTER (WHERE {predicate}))"
        for stage, predicate in stage_filters.items()
    )
    return balanced_df.selectExpr(f"array({structs_sql}) AS entries").selectExpr(
        "inline(entries)"
    )
