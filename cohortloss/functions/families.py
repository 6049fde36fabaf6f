"""Curve families given by the caller, and a bounded least-squares solver for any of them."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from cohortloss.functions.curves import np_normal_cdf

CANDIDATES, STARTS, STEPS = 600, 8, 80


@dataclass(frozen=True)
class Family:
    """A curve of age: ``formula(age, p1, p2, ...)`` works on numpy arrays that broadcast against each other.

    ``start`` and ``bounds`` hold one value and one (lowest, highest) pair per parameter.
    """

    name: str
    formula: Callable[..., np.ndarray]
    start: tuple[float, ...]
    bounds: tuple[tuple[float, float], ...]


def _gompertz(t, p1, p2):
    return -np.expm1(-p1 * np.where(p2 == 0, t, np.expm1(p2 * t) / np.where(p2 == 0, 1.0, p2)))


#: Shares of loans lost by an age, without a ceiling of their own.
TIMING = (
    Family("weibull", lambda t, p1, p2: -np.expm1(-np.power(t / p2, p1)), (1.0, 200.0), ((0.1, 10.0), (1.0, 10000.0))),
    Family("lognormal", lambda t, p1, p2: np_normal_cdf((np.log(t) - p1) / p2), (5.0, 1.0), ((0.0, 20.0), (0.1, 10.0))),
    Family("gompertz", _gompertz, (0.001, 0.0), ((0.0, 1.0), (-1.0, 1.0))),
)


def _spread(family: Family) -> np.ndarray:
    """Points that fill the box evenly: by order of magnitude where a range allows it, else denser towards 0."""
    grid = np.arange(1, CANDIDATES + 1)
    columns = []
    for k, (low, high) in enumerate(family.bounds):
        # Multiples of irrational steps, the square roots of different primes, leave no gaps.
        u = grid * np.sqrt([2, 3, 5, 7, 11, 13, 17, 19][k % 8]) % 1.0
        if low > 0:
            columns.append(low * (high / low) ** u)
        else:
            at = np.cbrt(low) + u * (np.cbrt(high) - np.cbrt(low))
            columns.append(at ** 3)
    return np.vstack([family.start, np.column_stack(columns)])


def solve(family: Family, t: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, float]:
    """Parameters within the bounds that minimise the sum of squared errors, and that sum.

    The best of many spread points are improved together by damped Gauss-Newton steps.  A parameter at a bound that
    the error pushes it against stays there for the step.
    """
    low, high = np.array(family.bounds).T

    def errors(p: np.ndarray) -> np.ndarray:
        with np.errstate(all="ignore"):
            value = family.formula(t[None, :], *(p[:, k:k + 1] for k in range(p.shape[1])))
        return np.nan_to_num(np.broadcast_to(value, (len(p), len(t))) - y, nan=1e6, posinf=1e6, neginf=-1e6)

    p = np.clip(_spread(family), low, high)
    p = p[np.argsort((errors(p) ** 2).sum(axis=1), kind="stable")[:STARTS]]
    r = errors(p)
    sse, damping = (r ** 2).sum(axis=1), np.full(len(p), 1e-3)
    for _ in range(STEPS):
        slopes = np.empty((len(p), len(t), len(low)))
        for k in range(len(low)):
            step = 1e-6 * np.maximum(np.abs(p[:, k]), 1e-4)
            step = np.where(p[:, k] + step > high[k], -step, step)
            moved = p.copy()
            moved[:, k] += step
            slopes[:, :, k] = (errors(moved) - r) / step[:, None]
        pull = np.einsum("snk,sn->sk", slopes, r)
        held = (p <= low) & (pull > 0) | (p >= high) & (pull < 0)
        slopes[np.broadcast_to(held[:, None, :], slopes.shape)] = 0.0
        pull[held] = 0.0
        square = np.einsum("snj,snk->sjk", slopes, slopes)
        # Each parameter in units of its own effect; the damping then keeps the equations solvable.
        size = np.sqrt(np.einsum("skk->sk", square))
        size = np.where(size > 1e-150, size, 1.0)
        square /= size[:, :, None] * size[:, None, :]
        square[:, range(len(low)), range(len(low))] = 1 + damping[:, None]
        new = np.clip(p - np.linalg.solve(square, (pull / size)[:, :, None])[:, :, 0] / size, low, high)
        fresh = errors(new)
        total = (fresh ** 2).sum(axis=1)
        better = total < sse
        done = np.all(sse - total <= 1e-14 * sse + 1e-18) and np.all(damping > 1e3)
        p[better], r[better], sse[better] = new[better], fresh[better], total[better]
        damping = np.where(better, np.maximum(damping / 5, 1e-9), damping * 4)
        if done:
            break
    best = int(np.argmin(sse))
    return p[best], float(sse[best])
