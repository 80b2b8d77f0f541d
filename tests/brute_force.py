"""Brute-force reference implementations in NumPy and plain Python, written directly from the definitions."""

import unicodedata

import numpy as np
import pandas as pd


def indicators(df, training, columns):
    """One-hot encode ``columns`` using the sorted non-null categories in ``training``."""
    indicator_cols = {
        f"{name}={value}": (df[name] == value).astype(float)
        for name in columns
        for value in sorted(training[name].dropna().unique())
    }
    return pd.DataFrame(indicator_cols, index=df.index)


def impute_missing(df, training, numeric, categorical=()):
    """Impute missing values with the training mean for numeric columns and the mode for categorical columns."""
    fill_values = training[list(numeric)].mean().to_dict() | {
        name: min(training[name].mode()) for name in categorical
    }
    return df.astype(dict.fromkeys(numeric, float)).fillna(fill_values)


def encode_features(df, training, numeric, categorical, fill_categories=False):
    """Return imputed numeric columns followed by one-hot encoded categorical columns."""
    mode_cols = categorical if fill_categories else ()
    df = impute_missing(df, training, numeric, mode_cols)
    training = impute_missing(training, training, numeric, mode_cols)
    return df[numeric].join(indicators(df, training, categorical))


def standardise(matrix, training):
    """Standardise columns using the ``training`` mean and standard deviation. Constant columns become 0."""
    matrix = np.asarray(matrix, float)
    training = np.asarray(training, float)
    return (matrix - training.mean(axis=0)) / np.where(
        np.ptp(training, axis=0) > 0, training.std(axis=0), np.inf
    )


def fit_linear_model(x, y, ridge=0.0, l1=0.0, l2=0.0):
    """Fit weights and an intercept directly on the rows, using proximal gradient descent for the L1 penalty."""
    x, y = np.asarray(x, float), np.asarray(y, float)
    xc = x - x.mean(axis=0)
    yc = y - y.mean()
    n_features = x.shape[1]
    x_augmented = np.vstack([xc, np.sqrt(ridge + l2 * len(y)) * np.eye(n_features)])
    weights = np.linalg.lstsq(
        x_augmented, np.r_[yc, np.zeros(n_features)], rcond=1e-11
    )[0]
    if l1:
        gram = x_augmented.T @ x_augmented / len(y)
        xty = xc.T @ yc / len(y)
        step_sizes = 1 / (n_features * np.maximum(np.diag(gram), 1e-30))
        for _ in range(5_000):
            updated_weights = weights - step_sizes * (gram @ weights - xty)
            weights = np.sign(updated_weights) * np.maximum(
                np.abs(updated_weights) - step_sizes * l1, 0
            )
    return weights, y.mean() - x.mean(axis=0) @ weights


def impute_by_regression(
    training, holdout=None, sweeps=1500, tolerance=0.1, floor=-np.inf, **penalty
):
    """Impute missing values by iterative regression and return the training rows followed by the holdout rows."""
    n_training = len(training)
    values = np.vstack([training, training[:0] if holdout is None else holdout]).astype(
        float
    )
    is_missing = np.isnan(values)
    is_training = np.arange(len(values)) < n_training
    threshold = tolerance * np.nanmax(np.abs(values[:n_training]))
    values = np.where(is_missing, np.nanmean(values[:n_training], axis=0), values)
    for _ in range(sweeps):
        previous_values = values.copy()
        for j in np.argsort(is_missing[:n_training].sum(axis=0), kind="stable"):
            regressors = np.delete(values, j, axis=1)
            observed = is_training & ~is_missing[:, j]
            weights, intercept = fit_linear_model(
                regressors[observed], values[observed, j], **penalty
            )
            values[is_missing[:, j], j] = np.maximum(
                regressors[is_missing[:, j]] @ weights + intercept, floor
            )
        if np.abs(values - previous_values)[:n_training].sum(axis=1).max() < threshold:
            break
    return np.maximum(values, floor)


def iqr_inlier_mask(df, columns, multipliers=None):
    """Return a boolean mask of the rows within the IQR bounds, filtering on each column in turn."""
    is_inlier = pd.Series(True, df.index)
    for name in columns:
        q1, q3 = df[name][is_inlier].quantile([0.25, 0.75])
        margin = (multipliers or {}).get(name, 1.5) * (q3 - q1)
        is_inlier &= df[name].between(q1 - margin, q3 + margin)
    return is_inlier


def neighbours(points, k):
    """Return the indices and distances of each row's ``k`` nearest other rows, breaking ties by lowest index."""
    points = np.asarray(points, float)
    indices = []
    distances = []
    k = min(k, len(points) - 1)
    for i, point in enumerate(points):
        distance = np.sqrt(np.square(points - point).sum(axis=1))
        distance[i] = np.inf
        candidates = np.flatnonzero(distance <= np.partition(distance, k - 1)[k - 1])
        indices.append(candidates[np.argsort(distance[candidates], kind="stable")][:k])
        distances.append(distance[indices[-1]])
    return np.array(indices), np.array(distances)


def local_outlier_factors(points, k):
    """Compute the local outlier factor (LOF) of each point."""
    indices, distances = neighbours(points, k)
    density = 1 / (
        np.maximum(distances, distances[:, -1][indices]).mean(axis=1) + 1e-10
    )
    return density[indices].mean(axis=1) / density


def fit_pca(x_scaled):
    """Return the principal components, their explained variance ratios and the number needed to explain over 95%.

    Components are sorted by descending variance and signed so that the first feature's loading is non-negative.
    """
    _, singular_values, components = np.linalg.svd(x_scaled, full_matrices=False)
    ratios = singular_values**2 / (singular_values**2).sum()
    return (
        components * np.where(components[:, :1] < 0, -1, 1),
        ratios,
        int(np.argmax(np.cumsum(ratios) > 0.95)) + 1,
    )


def auc(labels, scores):
    """Compute the area under the ROC curve from the mean rank of the positive examples."""
    positive = np.asarray(labels) == 1
    return (
        pd.Series(np.asarray(scores)).rank()[positive].mean() - (positive.sum() + 1) / 2
    ) / (~positive).sum()


def f_score(labels, predicted, beta=1):
    """Compute the F-beta score for class 1."""
    labels = np.asarray(labels) == 1
    predicted = np.asarray(predicted) == 1
    return (
        (1 + beta**2)
        * (labels & predicted).sum()
        / max(beta**2 * labels.sum() + predicted.sum(), 1)
    )


def rmsle(actual, predicted):
    """Compute the root mean squared logarithmic error, using ln(1 + value)."""
    return np.sqrt(
        np.mean((np.log1p(np.asarray(actual)) - np.log1p(np.asarray(predicted))) ** 2)
    )


def normalised_words(text):
    """Pre-tokenise for WordPiece: strip control characters and accents, lower-case, isolate symbols and ideographs."""
    cleaned = (
        c
        for c in text or ""
        if c in "\t\r\n"
        or (c != "\ufffd" and unicodedata.category(c) not in ("Cc", "Cf"))
    )
    normalised = (
        c.lower()
        for c in unicodedata.normalize("NFD", "".join(cleaned))
        if unicodedata.category(c) != "Mn"
    )

    def is_single_char_token(c):
        return (
            unicodedata.category(c)[0] == "P"
            or (c.isascii() and not c.isalnum())
            or "\u4e00" <= c <= "\u9fff"
        )

    return "".join(
        f" {c} " if is_single_char_token(c) else c for c in normalised
    ).split()


def word_pieces(word, vocabulary):
    """Split a word into pieces by greedy longest match."""
    pieces, start = [], 0
    while start < len(word):
        prefix = "##" if start else ""
        stop = next(
            (
                end
                for end in range(len(word), start, -1)
                if prefix + word[start:end] in vocabulary
            ),
            None,
        )
        if stop is None or len(word) > 100:
            return ["[UNK]"]
        pieces.append(prefix + word[start:stop])
        start = stop
    return pieces


def tokenize_wordpiece(text, vocabulary, max_length=128):
    """Tokenise ``text``, wrap it in ``[CLS]`` and ``[SEP]``, and truncate to ``max_length``."""
    pieces = [
        piece
        for word in normalised_words(text)
        for piece in word_pieces(word, vocabulary)
    ]
    return ["[CLS]", *pieces, "[SEP]"][:max_length]


def find_mentions(text, terms):
    """Return the non-overlapping, leftmost-longest term matches at word boundaries."""
    mentions, start, lengths = (
        [],
        0,
        sorted({len(term) for term in terms if term}, reverse=True),
    )
    while start < len(text):
        matches = (
            text[start : start + length]
            for length in ([] if start and text[start - 1].isalnum() else lengths)
            if text[start : start + length] in terms
            and not text[start + length : start + length + 1].isalnum()
        )
        term = next(matches, None)
        mentions += [term] if term else []
        start += len(term or " ")
    return mentions
