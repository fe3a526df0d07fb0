"""Covariances of regression coefficients that allow for dependence within groups of rows."""

from __future__ import annotations

from typing import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelfit.functions.columns import stage
from panelfit.operators.moments import block_moments
from panelfit.operators.ols import OLSFit


def clustered_covariances(rows: DataFrame, group_col: str,
                          models: Mapping[str, tuple[OLSFit, Mapping[str, Column], Column]]) -> dict[str, tuple[int, np.ndarray | None]]:
    """Per model, the number of groups and the covariance matrix of its parameters, constant first.

    A model comes with its design columns and its target, which is null on rows that it was not fitted on. Rows without
    a group form one. The matrix is None with a single group or without residual degrees of freedom.

    Residuals times design values are summed for each group in one pass over the rows; the cross products of
    these sums are summed in another over the groups, so neither rows nor groups come to one place.
    """
    columns, sums, blocks = [F.col(group_col).alias("_group")], [], {}
    for i, (name, (fit, design, target)) in enumerate(models.items()):
        # Design values are centred as in the fit: large means would cost digits.
        centred = [F.lit(1.0), *[design[f].cast("double") - F.lit(float(m)) for f, m in zip(fit.features, fit.mean_x)]]
        columns += [(target - fit.predict_expr(design)).alias(f"_e{i}"), *[x.alias(f"_x{i}_{j}") for j, x in enumerate(centred)]]
        names = [f"_u{i}_{j}" for j in range(len(centred))]
        sums += [F.sum(F.col(f"_e{i}") * F.col(f"_x{i}_{j}")).alias(u) for j, u in enumerate(names)]
        blocks[name] = {u: F.col(u) for u in names}, None
    found = block_moments(stage(rows.select(*columns)).groupBy("_group").agg(*sums), blocks, {})

    out: dict[str, tuple[int, np.ndarray | None]] = {}
    for name, (fit, _, _) in models.items():
        groups, size = int(found[name].n), len(fit.features) + 1
        if groups < 2 or fit.n <= size:
            out[name] = groups, None
            continue
        bread = np.zeros((size, size))
        bread[0, 0], bread[1:, 1:] = 1 / fit.n, fit.xtx_pinv
        back = np.eye(size)
        back[0, 1:] = -fit.mean_x
        half = back @ bread
        out[name] = groups, groups / (groups - 1) * (fit.n - 1) / (fit.n - size) * half @ found[name].uncentred() @ half.T
    return out
