"""Perplexity-based quality filtering, with a language model trained and calibrated on trusted text."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabloom.functions.draws import DEFAULT_SEED, keyed_uniform
from tabloom.llm.corpus import select_texts
from tabloom.llm.kneser_ney import KneserNeyModel
from tabloom.operators.order_statistics import order_statistics
from tabloom.runtime import create_local_dataframe, materialize, ensure_min_partitions

KEEP_QUANTILE = 0.995


def compute_language_thresholds(
    samples: DataFrame, quantile: float
) -> tuple[dict[str | None, float], float | None]:
    """Return the exact ``quantile`` of ``perplexity`` per ``lang`` and overall (None if there are no samples).

    For a language with too few samples to estimate the quantile, the overall threshold is used as a lower bound.
    """

    def quantile_rank(n):
        return ceil(quantile * (n + 1)) - 1

    series = samples.selectExpr(
        "stack(2, false, lang, true, NULL) AS (overall, lang)", "perplexity AS value"
    )
    counts, order_stats = order_statistics(
        series,
        lambda counts: {
            key: [min(quantile_rank(n), n - 1)] for key, n in counts.items()
        },
    )
    thresholds = {key: value for (key, _), value in order_stats.items()}
    overall_threshold = thresholds.pop((True, None), None)
    return {
        key[1]: (
            threshold
            if quantile_rank(counts[key]) < counts[key]
            else max(threshold, overall_threshold)
        )
        for key, threshold in thresholds.items()
    }, overall_threshold


def score_quality(
    docs: DataFrame,
    trusted: DataFrame,
    quantile: float = KEEP_QUANTILE,
    calibration_fraction: float = 0.5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``perplexity``, the language's ``threshold`` and ``kept`` for each row of ``docs``.

    ``trusted`` is a subset of ``docs`` known to be high quality. It is split by text hash so that duplicates land in
    the same split. A ``calibration_fraction`` of it is held out to set each language's threshold at the ``quantile``
    of its perplexities, and the rest trains the model. Clean text is therefore retained at a rate of about
    ``quantile``, regardless of how much low-quality text the corpus contains.

    The threshold is inclusive. Null is treated as a separate language, and languages without trusted text fall back to
    the overall threshold. If the calibration set is empty, the threshold is null and all rows are kept. Empty text is
    scored by the probability of an immediate end of text. Duplicate input rows are preserved.
    """
    texts = select_texts(docs, "lang")
    trusted = select_texts(trusted)
    is_calibration = keyed_uniform(["text"], seed, "calibration") < calibration_fraction
    perplexities = KneserNeyModel.fit(
        ensure_min_partitions(trusted.filter(~is_calibration))
    ).perplexities(ensure_min_partitions(texts))
    scored = materialize(texts.drop("text").join(perplexities, "doc_id"))
    samples = materialize(
        scored.join(trusted.filter(is_calibration).select("doc_id"), "doc_id", "semi")
    )
    thresholds, overall_threshold = compute_language_thresholds(samples, quantile)
    threshold_lookup = F.broadcast(
        create_local_dataframe(
            docs.sparkSession, thresholds.items(), "language string, own double"
        )
    )
    with_thresholds = scored.join(
        threshold_lookup, F.expr("lang <=> language"), "left"
    ).select(
        "doc_id",
        "lang",
        "perplexity",
        F.coalesce("own", F.lit(overall_threshold)).alias("threshold"),
    )
    return with_thresholds.selectExpr(
        "*", "ifnull(perplexity <= threshold, true) AS kept"
    )
