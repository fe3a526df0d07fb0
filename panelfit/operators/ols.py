"""Least squares from moments, with inference and Spark prediction expressions.

The solve is a p x p problem on the driver (or inside an executor task for
per-group refits).  Columns are scaled to a correlation matrix before the
eigen-decomposition, which keeps the condition number small; directions with
an eigenvalue below a relative tolerance are treated as the null space, and
the reported coefficients are then the least-squares solution of smallest
Euclidean norm in the original units (constant included).
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field
from typing import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from panelfit.functions import distributions as dist
from panelfit.operators.moments import Moments

EIG_TOL = 1e-10


@dataclass(frozen=True)
class OLSFit:
    """A fitted linear model; everything here is small and lives on the driver."""

    features: tuple[str, ...]
    target: str
    intercept: bool
    coef: np.ndarray
    const: float
    n: float
    rank: int
    df_resid: float
    ssr: float
    sst: float
    mean_x: np.ndarray
    mean_y: float
    xtx_pinv: np.ndarray  # pinv of centred Sxx (with constant) or of raw X'X
    lev_rows: np.ndarray = field(repr=False)  # A such that h = 1/n + |A (x - mu)|^2
    cond_number: float = float("nan")

    @property
    def s2(self) -> float:
        return self.ssr / self.df_resid if self.df_resid > 0 else float("nan")

    @property
    def r2(self) -> float:
        return 1.0 - self.ssr / self.sst if self.sst > 0 else float("nan")

    @property
    def train_rmse(self) -> float:
        return math.sqrt(self.ssr / self.n) if self.n > 0 else float("nan")

    def terms(self) -> list[str]:
        return (["const"] if self.intercept else []) + list(self.features)

    def params(self) -> np.ndarray:
        return np.concatenate([[self.const], self.coef]) if self.intercept else self.coef.copy()

    def cov_params(self) -> np.ndarray:
        """Covariance matrix of :meth:`params` (constant first when present)."""
        s2 = self.s2
        if not self.intercept:
            return s2 * self.xtx_pinv
        P = self.xtx_pinv
        mu = self.mean_x
        p = len(self.features)
        cov = np.zeros((p + 1, p + 1))
        cov[0, 0] = s2 * (1.0 / self.n + mu @ P @ mu)
        cov[0, 1:] = cov[1:, 0] = -s2 * (P @ mu)
        cov[1:, 1:] = s2 * P
        return cov

    def coefficient_table(self) -> list[dict]:
        params = self.params()
        se = np.sqrt(np.clip(np.diag(self.cov_params()), 0.0, None))
        q = dist.t_ppf(0.975, self.df_resid)
        rows = []
        for pos, (term, b, s) in enumerate(zip(self.terms(), params, se)):
            t = b / s if s > 0 else float("nan")
            rows.append({
                "term": term, "position": pos, "coefficient": float(b), "std_error": float(s),
                "t_value": float(t), "p_value": float(dist.t_sf_two_sided(t, self.df_resid)),
                "ci_lower": float(b - q * s), "ci_upper": float(b + q * s),
            })
        return rows

    # ---- Spark expressions -------------------------------------------------
    def predict_expr(self, cols: dict[str, Column]) -> Column:
        """Intercept plus the weighted sum of the named feature columns."""
        expr = F.lit(float(self.const)) if self.intercept else F.lit(0.0)
        for name, b in zip(self.features, self.coef):
            if b != 0.0:
                expr = expr + F.lit(float(b)) * cols[name].cast("double")
        return expr

    def leverage_expr(self, cols: dict[str, Column]) -> Column:
        """h = x'(X'X)^+ x for the row's design vector, as one Column."""
        centre = self.mean_x if self.intercept else np.zeros(len(self.features))
        h = F.lit(1.0 / self.n) if self.intercept else F.lit(0.0)
        xs = [cols[name].cast("double") - F.lit(float(c)) for name, c in zip(self.features, centre)]
        for row in self.lev_rows:
            lin = None
            for a, x in zip(row, xs):
                if a != 0.0:
                    term = F.lit(float(a)) * x
                    lin = term if lin is None else lin + term
            if lin is not None:
                h = h + lin * lin
        return h

    def leverage(self, x: np.ndarray) -> float:
        centre = self.mean_x if self.intercept else 0.0
        z = self.lev_rows @ (np.asarray(x, dtype=float) - centre)
        return (1.0 / self.n if self.intercept else 0.0) + float(z @ z)

    def predict(self, x: np.ndarray) -> float:
        return (self.const if self.intercept else 0.0) + float(np.asarray(x) @ self.coef)

    def heldout_sse(self, group: Moments) -> float:
        """Sum of squared errors of this model on rows summarised by ``group``."""
        idx = group.index(list(self.features) + [self.target])
        S = group.S[np.ix_(idx, idx)]
        mu = group.mean[idx]
        v = np.concatenate([-self.coef, [1.0]])
        mean_err = v @ mu - (self.const if self.intercept else 0.0)
        return float(max(v @ S @ v, 0.0) + group.n * mean_err * mean_err)


def _scaled_pinv(M: np.ndarray, scale_ref: np.ndarray):
    """Pseudo-inverse of a PSD matrix through its correlation form.

    Returns (pinv, lev_rows, null_vectors, rank) where ``lev_rows`` A gives
    pinv = A'A and ``null_vectors`` spans the null space (columns).
    """
    p = M.shape[0]
    diag = np.diag(M).copy()
    live = diag > 1e-12 * np.maximum(scale_ref, 1e-300)
    live &= diag > 0
    idx = np.flatnonzero(live)
    pinv = np.zeros((p, p))
    null = [np.eye(p)[:, j] for j in np.flatnonzero(~live)]
    lev_rows = np.zeros((0, p))
    rank = 0
    if len(idx):
        d = np.sqrt(diag[idx])
        R = M[np.ix_(idx, idx)] / np.outer(d, d)
        w, V = np.linalg.eigh((R + R.T) / 2.0)
        keep = w > EIG_TOL * max(w.max(), 1e-300)
        rank = int(keep.sum())
        Vk = V[:, keep] / d[:, None]
        sub = (Vk / w[keep]) @ Vk.T
        pinv[np.ix_(idx, idx)] = sub
        rows = np.zeros((rank, p))
        rows[:, idx] = (Vk / np.sqrt(w[keep])).T
        lev_rows = rows
        for u in V[:, ~keep].T:
            v = np.zeros(p)
            v[idx] = u / d
            null.append(v)
    null_mat = np.column_stack(null) if null else np.zeros((p, 0))
    return pinv, lev_rows, null_mat, rank


def fit_ols(m: Moments, features: Sequence[str], target: str, intercept: bool = True,
            condition: bool = True) -> OLSFit:
    """Least squares of ``target`` on ``features`` from their moments.

    ``condition=False`` skips the condition number, which per-group refits
    do not report.
    """
    features = list(features)
    p = len(features)
    idx_x = m.index(features)
    iy = m.index([target])[0]
    n = float(m.n)
    if n <= 0:
        raise ValueError("cannot fit a model on zero rows")
    mu_x = m.mean[idx_x]
    mu_y = float(m.mean[iy])
    if intercept:
        Mxx = m.S[np.ix_(idx_x, idx_x)]
        Mxy = m.S[idx_x, iy]
        Myy = float(m.S[iy, iy])
        scale_ref = n * (mu_x ** 2 + 1.0)
    else:
        U = m.uncentred()
        Mxx = U[np.ix_(idx_x, idx_x)]
        Mxy = U[idx_x, iy]
        Myy = float(U[iy, iy])
        scale_ref = np.maximum(np.diag(Mxx), 1.0)
    pinv, lev_rows, null, rank_x = _scaled_pinv(Mxx, scale_ref)
    beta = pinv @ Mxy
    const = mu_y - float(mu_x @ beta) if intercept else 0.0
    if null.shape[1]:
        # Move along the null space to the solution of least norm in original units.
        if intercept:
            B = np.vstack([-(mu_x @ null)[None, :], null])
            b0 = np.concatenate([[const], beta])
        else:
            B = null
            b0 = beta
        a, *_ = np.linalg.lstsq(B, -b0, rcond=None)
        b = b0 + B @ a
        if intercept:
            const, beta = float(b[0]), b[1:]
        else:
            beta = b
    ssr = float(Myy - 2.0 * beta @ Mxy + beta @ Mxx @ beta)
    ssr = max(ssr, 0.0)
    rank = rank_x + (1 if intercept else 0)
    sst = float(m.S[iy, iy]) if intercept else Myy
    # Condition number of the design (constant included) in original units.
    if not condition:
        cond = float("nan")
    elif intercept:
        XtX = np.empty((p + 1, p + 1))
        XtX[0, 0] = n
        XtX[0, 1:] = XtX[1:, 0] = n * mu_x
        XtX[1:, 1:] = Mxx + n * np.outer(mu_x, mu_x)
    else:
        XtX = Mxx
    if condition:
        ev = np.linalg.eigvalsh((XtX + XtX.T) / 2.0) if XtX.size else np.array([1.0])
        cond = math.sqrt(ev.max() / ev.min()) if ev.min() > 0 else float("inf")
    return OLSFit(tuple(features), target, intercept, np.asarray(beta, dtype=float), float(const),
                  n, rank, n - rank, ssr, sst, mu_x, mu_y, pinv, lev_rows, cond)


def vif_from_moments(m: Moments, features: Sequence[str], centred: bool = True) -> list[float]:
    """Variance inflation factor of each feature given the others.

    Centred (with a constant): 1 / (1 - R2_j) from the correlation matrix.
    Uncentred (no constant): [(X'X)^-1]jj * (X'X)jj.  A column that is a linear
    combination of the others gets +inf.
    """
    features = list(features)
    idx = m.index(features)
    M = m.S[np.ix_(idx, idx)] if centred else m.uncentred()[np.ix_(idx, idx)]
    out = []
    for j in range(len(features)):
        others = [k for k in range(len(features)) if k != j]
        mjj = M[j, j]
        if mjj <= 0:
            out.append(float("inf"))
            continue
        if not others:
            out.append(1.0)
            continue
        Moo = M[np.ix_(others, others)]
        moj = M[others, j]
        scale_ref = np.maximum(np.diag(Moo), 1e-300) if not centred else m.n * (m.mean[idx][others] ** 2 + 1.0)
        pinv, _, _, _ = _scaled_pinv(Moo, scale_ref)
        resid = mjj - moj @ pinv @ moj
        ratio = resid / mjj
        out.append(float("inf") if ratio <= 1e-12 else float(1.0 / ratio))
    return out
