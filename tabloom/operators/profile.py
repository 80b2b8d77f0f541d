"""Table profiling reports in long format. The number of scans is independent of the number of columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabloom.functions.sql import literal, number, quote, stack
from tabloom.operators.order_statistics import exact_quantiles
from tabloom.operators.ranking import (
    running_count,
    running_sum,
    with_running_aggregates,
)
from tabloom.operators.schema import column_roles
from tabloom.runtime import create_local_dataframe

LOW_CARDINALITY_THRESHOLD = 10
QUARTILES = (0.25, 0.5, 0.75)
IQR_MULTIPLIER = 1.5
# 2 ** 15 HyperLogLog registers give a standard error of about 0.6%.
SKETCH_BITS = 15


def _is_floating(dtype: str) -> bool:
    return dtype in ("double", "float")


def _normalized_value_exprs(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Return a SQL expression per column, normalizing NaN to null and -0.0 to 0.0 in floating-point columns."""
    dtypes = dict(df.dtypes)
    return {
        name: f"({number(name)} + 0D)" if _is_floating(dtypes[name]) else quote(name)
        for name in columns
    }


def unpivot_numeric(
    df: DataFrame, columns: Sequence[str], *id_columns: str
) -> DataFrame:
    """Unpivot numeric columns to (column_name, value) rows, with missing values as null."""
    return df.selectExpr(
        stack({name: number(name) for name in columns}), *map(quote, id_columns)
    )


def unpivot_as_text(
    df: DataFrame, columns: Sequence[str], *id_columns: str
) -> DataFrame:
    """Unpivot columns to (column_name, value) rows, with values cast to string and missing values as null."""
    string_exprs = {
        name: f"CAST({expr} AS STRING)"
        for name, expr in _normalized_value_exprs(df, columns).items()
    }
    return df.selectExpr(stack(string_exprs), *map(quote, id_columns))


def _aggregate_per_column(
    df: DataFrame, value_exprs: Mapping[str, str], metrics: Mapping[str, str]
) -> DataFrame:
    """Return one row of metrics per column, even for empty input. Each metric is a SQL aggregate over ``{0}``."""
    struct_exprs = (
        f"named_struct('column_name', {literal(name)}, "
        + ", ".join(
            f"{literal(metric)}, {template.format(expr)}"
            for metric, template in metrics.items()
        )
        + ")"
        for name, expr in value_exprs.items()
    )
    return df.selectExpr(f"array({', '.join(struct_exprs)}) AS entries").selectExpr(
        "inline(entries)"
    )


def null_profile(df: DataFrame) -> DataFrame:
    """Count the missing and non-missing values in each column."""
    metrics = {"n_missing": "count(1) - count({0})", "n_present": "count({0})"}
    return _aggregate_per_column(
        df, _normalized_value_exprs(df, df.columns), metrics
    ).selectExpr("*", "n_missing > 0 AS has_gaps")


def zero_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the zero and non-zero values in each numeric column, ignoring missing values."""
    metrics = {"n_zero": "count_if({0} = 0)", "n_nonzero": "count_if({0} != 0)"}
    return _aggregate_per_column(df, {name: number(name) for name in columns}, metrics)


def column_profile(
    df: DataFrame, key: str | None = None, target: str | None = None
) -> DataFrame:
    """Report each column's data type, role, missing count and exact distinct count."""
    dtypes = dict(df.dtypes)
    value_exprs = _normalized_value_exprs(df, df.columns)
    stack_args = ", ".join(
        (
            f"{literal(name)}, {expr}, CAST(NULL AS STRING)"
            if _is_floating(dtypes[name])
            else f"{literal(name)}, CAST(NULL AS DOUBLE), CAST({expr} AS STRING)"
        )
        for name, expr in value_exprs.items()
    )
    counts = (
        df.selectExpr(
            f"stack({len(value_exprs)}, {stack_args}) AS (column_name, number, text)"
        )
        .groupBy("column_name", "number", "text")
        .agg(F.expr("count(1) AS n"), F.expr("number IS NULL AND text IS NULL AS gap"))
        .groupBy("column_name")
        .agg(
            F.expr("sum(n) AS n"),
            F.expr("sum(if(gap, n, 0)) AS gaps"),
            F.expr("count_if(NOT gap) AS kinds"),
        )
    )
    rows = [
        (name, dtypes[name], role)
        for name, role in column_roles(df.schema, key, target).items()
    ]
    column_info = create_local_dataframe(
        df.sparkSession,
        rows,
        "column_name string, data_type string, column_role string",
    )
    return column_info.join(counts, "column_name", "left").selectExpr(
        *column_info.columns,
        "zeroifnull(n) AS n_rows",
        "zeroifnull(gaps) AS n_missing",
        "zeroifnull(n - gaps) AS n_present",
        "zeroifnull(kinds) AS n_distinct",
        f"zeroifnull(kinds) <= {LOW_CARDINALITY_THRESHOLD} AS low_cardinality",
    )


def estimate_distinct(
    df: DataFrame, columns: Sequence[str], exact_up_to: int = LOW_CARDINALITY_THRESHOLD
) -> dict[str, int]:
    """Estimate distinct non-missing values per column with HyperLogLog. Counts up to ``exact_up_to`` are exact.

    Columns estimated at up to twice that threshold are recounted exactly, which is cheap at low cardinality.
    """
    hll_template = f"hll_sketch_estimate(hll_sketch_agg(if({{0}} IS NULL, NULL, xxhash64({{0}})), {SKETCH_BITS}))"
    estimates = dict(
        _aggregate_per_column(
            df, _normalized_value_exprs(df, columns), {"n": hll_template}
        ).collect()
    )
    recount_columns = [
        name for name in columns if 0 < estimates[name] <= 2 * exact_up_to
    ]
    if recount_columns:
        exact_counts = (
            unpivot_as_text(df, recount_columns)
            .distinct()
            .groupBy("column_name")
            .agg(F.count("value"))
        )
        estimates.update(exact_counts.collect())
    return estimates


def low_cardinality_columns(
    df: DataFrame, columns: Sequence[str], limit: int = LOW_CARDINALITY_THRESHOLD
) -> list[str]:
    """Return the columns with at most ``limit`` distinct non-missing values."""
    return [
        name
        for name, n_distinct in estimate_distinct(df, columns, limit).items()
        if n_distinct <= limit
    ]


def cardinality_report(
    df: DataFrame, limit: int = LOW_CARDINALITY_THRESHOLD
) -> DataFrame:
    """Report each column's approximate distinct count and whether it is low enough for one-hot encoding."""
    rows = [
        (name, n, n <= limit)
        for name, n in estimate_distinct(df, df.columns, limit).items()
    ]
    return create_local_dataframe(
        df.sparkSession,
        rows,
        "column_name string, approx_distinct bigint, low_cardinality boolean",
    )


def quartiles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the exact, linearly interpolated ``q1``, ``median`` and ``q3`` of each column."""
    quantiles = exact_quantiles(df, {name: number(name) for name in columns}, QUARTILES)
    rows = [(name, *values) for name, values in quantiles.items()]
    return create_local_dataframe(
        df.sparkSession, rows, "column_name string, q1 double, median double, q3 double"
    )


def approx_quartiles(
    df: DataFrame, columns: Sequence[str], rank_error: float = 0.001
) -> DataFrame:
    """Estimate quartiles and IQR outlier fences in a single pass, with relative rank error at most ``rank_error``."""
    metrics = {
        "n_present": "count({0})",
        "found": f"percentile_approx({{0}}, array{QUARTILES}, {round(4 / rank_error)})",
    }
    return _aggregate_per_column(
        df, {name: number(name) for name in columns}, metrics
    ).selectExpr(
        "column_name",
        "n_present",
        "found[0] AS q1",
        "found[1] AS median",
        "found[2] AS q3",
        f"q1 - {IQR_MULTIPLIER}D * (q3 - q1) AS fence_low",
        f"q3 + {IQR_MULTIPLIER}D * (q3 - q1) AS fence_high",
    )


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Summarize numeric columns: counts, zeros, mean, sample standard deviation, range and exact quartiles."""
    summary = (
        unpivot_numeric(df, columns)
        .groupBy("column_name")
        .agg(
            F.expr("count(value) AS n_present"),
            F.expr("count_if(value IS NULL) AS n_missing"),
            F.expr("count_if(value = 0) AS n_zero"),
            F.expr("avg(value) AS mean"),
            F.expr("stddev_samp(value) AS std"),
            F.expr("min(value) AS minimum"),
            F.expr("max(value) AS maximum"),
        )
    )
    count_columns = ["n_present", "n_missing", "n_zero"]
    joined = (
        quartiles(df, columns)
        .join(summary, "column_name", "left")
        .fillna(0, count_columns)
    )
    return joined.selectExpr(
        "column_name",
        *count_columns,
        "mean",
        "std",
        "minimum",
        "q1",
        "median",
        "q3",
        "maximum",
        "q3 - q1 AS iqr",
    )


def describe_filter_impact(
    df: DataFrame, columns: Sequence[str], condition: Column
) -> DataFrame:
    """Compare each column's statistics before and after filtering. ``change_rank`` 1 is the largest change."""
    statistics = {
        "count": "count",
        "mean": "avg",
        "std": "stddev_samp",
        "min": "min",
        "max": "max",
    }
    struct_exprs = ", ".join(
        f"named_struct('statistic', '{name}', 'original', double({function}(value)), "
        f"'cleaned', double({function}(value) FILTER (WHERE _kept)))"
        for name, function in statistics.items()
    )
    unpivoted = unpivot_numeric(df.withColumn("_kept", condition), columns, "_kept")
    return (
        unpivoted.groupBy(F.col("column_name").alias("feature"))
        .agg(F.expr(f"array({struct_exprs}) AS entries"))
        .selectExpr("feature", "inline(entries)")
        .selectExpr("*", "original - cleaned AS difference")
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY statistic ORDER BY round(abs(difference), 9) DESC NULLS LAST, feature) "
            "AS change_rank",
        )
    )


def boxplot_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute quartiles, whiskers (the most extreme values within the IQR fences) and outlier counts per side."""
    column_quartiles = quartiles(df, columns)
    lower_fence = f"q1 - {IQR_MULTIPLIER}D * (q3 - q1)"
    upper_fence = f"q3 + {IQR_MULTIPLIER}D * (q3 - q1)"
    whisker_stats = (
        unpivot_numeric(df, columns)
        .join(F.broadcast(column_quartiles), "column_name")
        .groupBy("column_name")
        .agg(
            F.expr("count(value) AS n_present"),
            F.expr(
                f"min(value) FILTER (WHERE value BETWEEN {lower_fence} AND {upper_fence}) AS whisker_low"
            ),
            F.expr(
                f"max(value) FILTER (WHERE value BETWEEN {lower_fence} AND {upper_fence}) AS whisker_high"
            ),
            F.expr(f"count_if(value < {lower_fence}) AS n_below"),
            F.expr(f"count_if(value > {upper_fence}) AS n_above"),
        )
    )
    return (
        column_quartiles.join(whisker_stats, "column_name", "left")
        .fillna(0, ["n_present", "n_below", "n_above"])
        .select(
            "column_name",
            "n_present",
            "q1",
            "median",
            "q3",
            "whisker_low",
            "whisker_high",
            "n_below",
            "n_above",
        )
    )


def histograms(
    df: DataFrame,
    columns: Sequence[str],
    bins: int,
    means: Mapping[str, str] | None = None,
) -> DataFrame:
    """Count rows in equal-width bins over each column's range, including empty bins.

    The last bin includes the maximum, and a constant column's range is widened by 0.5 on each side. ``means`` maps
    additional output columns to the input columns to average per bin.
    """
    means = means or {}
    bounds = _aggregate_per_column(
        df,
        {name: number(name) for name in columns},
        {"low": "min({0})", "high": "max({0})"},
    )
    rows = [
        (name, low, high) if low < high else (name, low - 0.5, high + 0.5)
        for name, low, high in bounds.filter("low IS NOT NULL").collect()
    ]
    ranges = create_local_dataframe(
        df.sparkSession, rows, "column_name string, _low double, _high double"
    )
    bin_expr = (
        f"int(least(floor((value - _low) / (_high - _low) * {bins}), {bins - 1}))"
    )
    counts = (
        unpivot_numeric(df, columns, *dict.fromkeys(means.values()))
        .filter("value IS NOT NULL")
        .join(F.broadcast(ranges), "column_name")
        .groupBy("column_name", F.expr(f"{bin_expr} AS bin"))
        .agg(
            F.count("*").alias("n_rows"),
            *(
                F.expr(f"avg({number(source)})").alias(name)
                for name, source in means.items()
            ),
        )
    )
    all_bins = ranges.selectExpr(
        "*", f"explode(sequence(0, {bins - 1})) AS bin"
    ).selectExpr(
        "column_name",
        "bin",
        f"_low + bin * (_high - _low) / {bins} AS bin_low",
        f"_low + (bin + 1) * (_high - _low) / {bins} AS bin_high",
    )
    return all_bins.join(counts, ["column_name", "bin"], "left").fillna(0, ["n_rows"])


def category_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows per (column_name, value) as ``n_rows``, treating null as a separate category."""
    return (
        unpivot_as_text(df, columns)
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("n_rows"))
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each value's count, share of the column's non-null rows and frequency rank (1 is the most frequent)."""
    ranked = with_running_aggregates(
        category_counts(df, columns),
        ["column_name"],
        [F.desc("n_rows"), F.asc_nulls_last("value")],
        before={"commoner": running_count()},
        overall={"n_present": running_sum(F.expr("if(value IS NULL, 0, n_rows)"))},
    )
    return ranked.selectExpr(
        "column_name",
        "commoner + 1 AS value_rank",
        "value",
        "n_rows",
        "if(value IS NULL, NULL, n_rows / n_present) AS share",
    )


def category_drift(
    df: DataFrame, columns: Sequence[str], split_column: str
) -> DataFrame:
    """Find non-null categories that occur under only one value of ``split_column``, reported as ``only_in``."""
    counts = (
        unpivot_as_text(df, columns, split_column)
        .filter("value IS NOT NULL")
        .groupBy("column_name", "value", split_column)
        .count()
    )
    summary = counts.groupBy("column_name", "value").agg(
        F.min(split_column).alias("only_in"),
        F.sum("count").alias("n_rows"),
        F.count("*").alias("n_sides"),
    )
    return summary.filter("n_sides = 1").drop("n_sides")
