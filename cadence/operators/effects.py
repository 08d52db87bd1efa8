"""Effects of two factors on a measure, each tested with the other accounted for."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.operators.hypothesis import f_upper_tail_p

NOTHING = 1e-9  # sums of squares up to this share of the total count as 0


def _fit(levels: list[pd.Series], n: np.ndarray, mean: np.ndarray) -> tuple[float, int]:
    """Residual sum of squares between cells, and independent effects, of a constant and one effect per level."""
    design = np.column_stack([np.ones(len(n)), *[pd.get_dummies(x).to_numpy(float) for x in levels]]) * np.sqrt(n)[:, None]
    target = mean * np.sqrt(n)
    found, _, rank, _ = np.linalg.lstsq(design, target, rcond=1e-10)
    return float(((target - design @ found) ** 2).sum()), int(rank)


def factor_effects(features: DataFrame, factors: Sequence[str], by: str = "listener_id", measure: str = "session_count") -> DataFrame:
    """One row per series and factor: df, df_resid, f_stat, p_value and effect_share.

    The full model fits ``measure`` by least squares as a constant plus an effect per level of every factor; it is
    compared with the one that leaves the factor out.  ``effect_share`` is the part of the smaller model's residual
    sum of squares that the factor explains.  The three statistics are null where the factor has no effect of its
    own to test, no rows are left over or the full model leaves nothing unexplained.

    The rows are first reduced to counts, means and deviations per combination of levels, so a series' fit reads a
    table as small as the calendar, however many rows it has.
    """
    x = F.col(measure).cast("double")
    cells = features.groupBy(by, *factors).agg(F.count(x).alias("n"), F.avg(x).alias("mean"), F.var_pop(x).alias("var")).where("n > 0")

    def compare(cell: pd.DataFrame) -> pd.DataFrame:
        cell = cell.sort_values(list(factors))
        n, within = cell["n"].to_numpy(float), float((cell["n"] * cell["var"]).sum())
        mean = cell["mean"].to_numpy() - np.average(cell["mean"], weights=n)
        total = within + float((n * mean**2).sum())
        between, rank = _fit([cell[f] for f in factors], n, mean)
        left, spare, rows = within + between, int(n.sum()) - rank, []
        for factor in factors:
            without, fewer = _fit([cell[f] for f in factors if f != factor], n, mean)
            gain, df = without - between, rank - fewer
            gain = gain if gain > NOTHING * total else 0.0
            known = df > 0 and spare > 0 and left > NOTHING * total
            rows.append((cell[by].iloc[0], factor, df, spare, gain / df / (left / spare) if known else None, gain / (left + gain) if known else None))
        return pd.DataFrame(rows, columns=[by, "factor", "df", "df_resid", "f_stat", "effect_share"])

    kind = features.schema[by].dataType.simpleString()
    told = cells.groupBy(by).applyInPandas(compare, f"`{by}` {kind}, factor string, df int, df_resid int, f_stat double, effect_share double")
    p = f_upper_tail_p(F.col("f_stat"), F.col("df").cast("double"), F.col("df_resid").cast("double"))
    return told.select(by, "factor", "df", "df_resid", "f_stat", p.alias("p_value"), "effect_share")
