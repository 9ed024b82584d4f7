"""Exponential smoothing with a damped additive trend, optionally seasonal.

The damped additive Holt-Winters recurrence (Winters 1960; Gardner and
McKenzie 1985). With level l, trend b, damping phi and the season s from 12
steps back, each observation y gives the one-step error
e = y - (l + phi*b + s) and the updates
    l' = l + phi*b + alpha*e,   b' = phi*b + alpha*beta*e,   s' = s + gamma*e.
The h-step forecast is l + (phi + ... + phi^h) * b plus that month's season.

Smoothing parameters minimise the sum of squared one-step errors over a fixed
grid; the recurrence runs for every grid point at once as NumPy vectors, and
ties go to the first grid point, so the fit is deterministic. This runs inside
one company's group, a series of at most a few dozen points.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

import numpy as np

SEASON = 12
MIN_POINTS = 12           # smoothing needs this many points
SEASONAL_MIN_POINTS = 24  # yearly seasonality from two full years

_ALPHAS = (0.05, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 0.99)
_BETAS = (0.01, 0.05, 0.1, 0.2, 0.4)
_PHIS = (0.8, 0.85, 0.9, 0.95, 0.98)
_GAMMAS = (0.01, 0.05, 0.1, 0.2, 0.4)


@dataclass(frozen=True)
class SmoothingFit:
    alpha: float
    beta: float
    phi: float
    gamma: float
    seasonal: bool
    level: float
    trend: float
    season: np.ndarray     # the last SEASON seasonal states, oldest first (zeros when not seasonal)
    fitted: np.ndarray     # one-step-ahead predictions of each observation
    n: int

    def forecast(self, horizon: int) -> np.ndarray:
        out = np.empty(horizon)
        damp = 0.0
        for h in range(1, horizon + 1):
            damp += self.phi**h
            s = self.season[(h - 1) % SEASON] if self.seasonal else 0.0
            out[h - 1] = self.level + damp * self.trend + s
        return out


def _initial_state(y: np.ndarray, seasonal: bool):
    if seasonal:
        first, second = y[:SEASON].mean(), y[SEASON:2 * SEASON].mean()
        return first, (second - first) / SEASON, y[:SEASON] - first
    trend = y[1] - y[0] if len(y) > 1 else 0.0
    return y[0], trend, np.zeros(SEASON)


def fit_smoothing(y: np.ndarray, seasonal: bool = True) -> SmoothingFit:
    """Fit the damped-trend model to y, with yearly seasons from 24 points unless `seasonal` is false."""
    y = np.asarray(y, dtype=float)
    n = len(y)
    seasonal = seasonal and n >= SEASONAL_MIN_POINTS
    gammas = _GAMMAS if seasonal else (0.0,)
    grid = np.array(list(itertools.product(_ALPHAS, _BETAS, _PHIS, gammas)))
    alpha, beta, phi, gamma = grid.T
    k = len(grid)
    l0, b0, s0 = _initial_state(y, seasonal)
    level = np.full(k, l0)
    trend = np.full(k, b0)
    season = np.tile(s0, (k, 1))  # column j holds the state for step t with t % SEASON == j
    fitted = np.empty((k, n))
    sse = np.zeros(k)
    for t in range(n):
        j = t % SEASON
        s = season[:, j] if seasonal else 0.0
        yhat = level + phi * trend + s
        e = y[t] - yhat
        fitted[:, t] = yhat
        sse += e * e
        new_level = level + phi * trend + alpha * e
        trend = phi * trend + alpha * beta * e
        level = new_level
        if seasonal:
            season[:, j] = s + gamma * e
    best = int(np.argmin(sse))
    # Season states for the steps after the last observation, in order.
    upcoming = np.array([season[best, (n + h) % SEASON] for h in range(SEASON)])
    return SmoothingFit(
        alpha=float(alpha[best]), beta=float(beta[best]), phi=float(phi[best]), gamma=float(gamma[best]),
        seasonal=seasonal, level=float(level[best]), trend=float(trend[best]),
        season=upcoming if seasonal else np.zeros(SEASON), fitted=fitted[best], n=n,
    )
