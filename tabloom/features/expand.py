"""Polynomial and interaction terms of the feature array."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations, combinations_with_replacement, groupby

import numpy as np
from pyspark.sql import DataFrame

from tabloom.functions.arrays import (
    FEATURES,
    validate_feature_count,
    get_feature_count,
    map_matrix,
    iter_row_chunks,
)
from tabloom.operators.moments import compute_moments
from tabloom.stages import Fitted, Learner


def polynomial_terms(
    n_features: int, degree: int, interaction_only: bool, include_bias: bool
) -> list[tuple[int, ...]]:
    """Return the feature indices of each term, ordered by degree and then by index: x, y, xx, xy, yy."""
    choose = combinations if interaction_only else combinations_with_replacement
    return [
        term
        for order in range(0 if include_bias else 1, degree + 1)
        for term in choose(range(n_features), order)
    ]


def _plan_product_runs(
    terms: Sequence[tuple[int, ...]],
) -> list[tuple[int, int, int, int]]:
    """Group terms into contiguous runs, each the product of one feature and a slice of lower-degree terms.

    Each run is a (feature index, source start, destination start, length) tuple.
    """
    term_to_index = {term: index for index, term in enumerate(terms)}
    runs = []
    for (order, _), run in groupby(terms, lambda term: (len(term), term[:1])):
        if order > 1:
            first, *rest = run
            runs.append(
                (
                    first[0],
                    term_to_index[first[1:]],
                    term_to_index[first],
                    len(rest) + 1,
                )
            )
    return runs


def _expand_polynomial(
    matrix: np.ndarray, runs: Sequence[tuple], bias: int, means=None, scales=None
) -> np.ndarray:
    """Expand rows into polynomial terms. Each term is stored contiguously, so a run takes one multiplication."""
    terms = np.empty(
        (bias + matrix.shape[1] + sum(run[-1] for run in runs), len(matrix))
    )
    terms[:bias], terms[bias : bias + matrix.shape[1]] = 1, matrix.T
    for feature_index, src, dst, length in runs:
        np.multiply(
            terms[src : src + length],
            terms[bias + feature_index],
            out=terms[dst : dst + length],
        )
    if means is not None:
        terms -= means[:, None]
        terms *= scales[:, None]
    return terms.T


@dataclass
class PolynomialFeaturesModel(Fitted):
    """Replace the feature array with its polynomial terms, standardised if ``means`` and ``scales`` are set."""

    width: int
    degree: int
    interaction_only: bool = False
    include_bias: bool = False
    means: list[float] | None = None
    scales: list[float] | None = None

    def terms(self) -> list[tuple[int, ...]]:
        """Return the indices of the features multiplied in each term."""
        return polynomial_terms(
            self.width, self.degree, self.interaction_only, self.include_bias
        )

    def term_names(self, feature_names: Sequence[str]) -> list[str]:
        """Return a readable name for each term."""
        return [
            "*".join(feature_names[index] for index in term) or "1"
            for term in self.terms()
        ]

    def expander(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that expands a feature matrix into polynomial terms, for use on executors."""
        scaling = (
            {}
            if self.means is None
            else {"means": np.array(self.means), "scales": np.array(self.scales)}
        )
        return partial(
            _expand_polynomial,
            runs=_plan_product_runs(self.terms()),
            bias=int(self.include_bias),
            **scaling
        )

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            FEATURES,
            map_matrix(
                validate_feature_count(self.width), self.expander(), "array<double>"
            ),
        )


@dataclass
class PolynomialFeatures(Learner):
    """Generate all monomials up to ``degree``, or only products of distinct features if ``interaction_only`` is set.

    With ``standardise``, the terms' moments are computed within each task, so the wide rows are never materialized.
    """

    degree: int
    interaction_only: bool = False
    include_bias: bool = False
    standardise: bool = False

    def _fit(self, df: DataFrame) -> PolynomialFeaturesModel:
        model = PolynomialFeaturesModel(
            get_feature_count(df), self.degree, self.interaction_only, self.include_bias
        )
        if self.standardise:
            moments = compute_moments(
                df, FEATURES, products=False, derive=model.expander()
            )
            model.means, model.scales = (
                moments.mean.tolist(),
                moments.inverse_std.tolist(),
            )
        return model
