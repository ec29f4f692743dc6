"""Naive single-machine reference implementations of the model computations."""

import numpy as np
import pandas as pd


def sigmoid(z):
    return 1 / (1 + np.exp(-np.asarray(z, dtype=float)))


def logit(p):
    return np.log(p / (1 - p))


def mean_logit_loss(z, y):
    return np.logaddexp(0, np.asarray(z) * (1 - 2 * np.asarray(y))).mean()


def mean_log_loss(p, y, epsilon=1e-7):
    p = np.clip(p, epsilon, 1 - epsilon)
    return -np.log(np.where(np.asarray(y) == 1, p, 1 - p)).mean()


def auc(score, y):
    score, y = np.asarray(score), np.asarray(y)
    return (np.sign(score[y == 1][:, None] - score[y == 0][None, :]).mean() + 1) / 2


def logistic(x, y, penalty, intercept_penalty=0.0):
    """Fit a logistic regression with damped Newton steps and return the weights and intercept.

    ``penalty`` is the L2 penalty, either a scalar or one value per column.
    """
    design = np.column_stack([x, np.ones(len(x))])
    ridge = np.diag([*np.broadcast_to(penalty, design.shape[1] - 1), intercept_penalty])
    coefficients = np.zeros(design.shape[1])
    for _ in range(100):
        p = sigmoid(design @ coefficients)
        gradient = design.T @ (p - np.asarray(y)) + ridge @ coefficients
        coefficients -= (
            np.linalg.solve((design.T * p * (1 - p)) @ design + ridge, gradient) / 2
        )
    return coefficients[:-1], coefficients[-1]


def signed_identities(games):
    """Return a signed one-hot encoding of teams, quarterbacks and coaches: 1 for home, -1 for away."""
    home, away = (
        games[[f"{side}_team", f"{side}_qb_id", f"{side}_coach"]]
        for side in ("home", "away")
    )
    home, away = (
        pd.get_dummies(side, ["team", "qb", "coach"], dtype=float)
        for side in (home, away)
    )
    return home.sub(away, fill_value=0)


def temperature(z, y, low, high):
    """Find the temperature that minimises log loss by bisection on the gradient."""
    margins = np.asarray(z) * (2 * np.asarray(y) - 1)
    for _ in range(100):
        midpoint = (low + high) / 2
        is_overconfident = (
            np.sum(margins * np.exp(-np.logaddexp(0, margins / midpoint))) < 0
        )
        low, high = (midpoint, high) if is_overconfident else (low, midpoint)
    return low


def standardise(values, train_values):
    """Impute and centre with the training mean, then scale by the imputed training data's population std dev."""
    mean = train_values.mean().fillna(0)
    scale = train_values.fillna(mean).std(ddof=0)
    return ((values.fillna(mean) - mean) / scale.where(scale >= 1e-9, 1)).to_numpy()


def predict_ridge(x_train, y_train, x, penalty):
    x_mean = x_train.mean(axis=0)
    y_mean = y_train.mean(axis=0)
    x_centred = x_train - x_mean
    weights = np.linalg.solve(
        x_centred.T @ x_centred + penalty * np.eye(len(x_mean)),
        x_centred.T @ (y_train - y_mean),
    )
    return (x - x_mean) @ weights + y_mean


def apply_default_blend(games):
    """Add served probabilities and the overlay flag to games with lines and ``p_home_model``, using inlined constants."""
    p_home, p_away = (
        np.where(odds < 0, -odds, 100) / (odds.abs() + 100)
        for odds in (games.home_moneyline, games.away_moneyline)
    )
    p_market = sigmoid(
        0.9225
        * logit(
            (p_home / (p_home + p_away)).fillna(1 / (1 + np.exp(games.spread_line / 6)))
        )
        + 0.0339
    )
    model_logit, market_logit = (
        np.clip(logit(p), -2.5, 2.5) for p in (games.p_home_model, p_market)
    )
    p_meta = sigmoid(
        1.7903 * (model_logit - 0.1744) / 1.8961
        + 0.305 * (market_logit - 0.2208) / 0.7376
        + 0.3532
    )
    p_final = np.where(
        np.isnan(p_market),
        games.p_home_model,
        (0.96 * p_meta + 0.04 * p_market).clip(0.02, 0.98),
    )
    blended = games.assign(
        p_market_cal=p_market,
        p_meta=p_meta.clip(0.02, 0.98),
        p_final=p_final,
        edge=p_final - p_market,
    )
    overlay_condition = "0.1 <= p_market_cal <= 0.9 and 0.1 <= p_final <= 0.9 and 0.05 <= abs(edge) <= 0.2"
    return blended.assign(is_overlay=blended.eval(overlay_condition).astype(int))
