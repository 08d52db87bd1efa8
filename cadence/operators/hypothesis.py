"""Welch's t-test and one-way ANOVA per series, with p-values on the JVM.

Statistics come from grouped moments (count, mean, sample variance), so the
data never leaves the executors; only one row per series (and group) is
shuffled.  P-values use the regularized incomplete beta function from Apache
Commons Math, which ships with Spark, through ``reflect``; it runs once per
result row.  Undefined statistics are null, never an error.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.calendar import WEEK_DAYS, WEEKEND_DAYS, WORK_DAYS


def regularized_beta(x: Column, a: Column, b: Column) -> Column:
    """I_x(a, b); null when an argument is null."""
    value = F.call_function(
        "reflect",
        F.lit("org.apache.commons.math3.special.Beta"),
        F.lit("regularizedBeta"),
        x.cast("double"),
        a.cast("double"),
        b.cast("double"),
    ).cast("double")
    return F.when(x.isNotNull() & a.isNotNull() & b.isNotNull(), value)


def student_t_two_sided_p(t: Column, df: Column) -> Column:
    """Two-sided tail probability of Student's t with ``df`` degrees of freedom."""
    return regularized_beta(df / (df + t * t), df / 2.0, F.lit(0.5))


def f_upper_tail_p(f: Column, d1: Column, d2: Column) -> Column:
    """Upper tail probability of the F(d1, d2) distribution at ``f``."""
    return regularized_beta(d2 / (d2 + d1 * f), d2 / 2.0, d1 / 2.0)


def welch_t_test(
    features: DataFrame,
    by: Sequence[str] = ("listener_id",),
    measure: str = "session_count",
    day_name: str = "day_of_week",
) -> DataFrame:
    """Weekday (Monday-Friday) minus weekend (Saturday, Sunday) Welch test per series."""
    x = F.col(measure).cast("double")
    wd = F.col(day_name).isin(*WORK_DAYS)
    we = F.col(day_name).isin(*WEEKEND_DAYS)
    m = features.groupBy(*by).agg(
        F.count(F.when(wd, x)).alias("n_weekday"),
        F.count(F.when(we, x)).alias("n_weekend"),
        F.avg(F.when(wd, x)).alias("mean_weekday"),
        F.avg(F.when(we, x)).alias("mean_weekend"),
        F.var_samp(F.when(wd, x)).alias("_v1"),
        F.var_samp(F.when(we, x)).alias("_v2"),
    )
    n1, n2 = F.col("n_weekday"), F.col("n_weekend")
    e1, e2 = F.col("_v1") / n1, F.col("_v2") / n2
    defined = (n1 >= 2) & (n2 >= 2) & ((F.col("_v1") > 0) | (F.col("_v2") > 0))
    t = F.when(defined, (F.col("mean_weekday") - F.col("mean_weekend")) / F.sqrt(e1 + e2))
    df = F.when(defined, (e1 + e2) * (e1 + e2) / (e1 * e1 / (n1 - 1) + e2 * e2 / (n2 - 1)))
    out = m.withColumn("t_stat", t).withColumn("df", df)
    out = out.withColumn("p_value", student_t_two_sided_p(F.col("t_stat"), F.col("df")))
    return out.select(*by, "n_weekday", "n_weekend", "mean_weekday", "mean_weekend", "t_stat", "df", "p_value")


def one_way_anova(
    features: DataFrame,
    group: str,
    by: Sequence[str] = ("listener_id",),
    measure: str = "session_count",
    levels: Sequence[str] | None = None,
) -> DataFrame:
    """One-way ANOVA of ``measure`` across ``group`` values per series.

    With ``levels`` the groups are that fixed list and every level must be
    present, and rows with other values are left out, though their series stays;
    without it the groups are the values observed.  F and p are null
    when fewer than two groups (or a missing level), no residual degrees of
    freedom, or zero within-group variation.  F has 12 decimals: those behind them
    depend on the order in which Spark adds the groups up.
    """
    x = F.col(measure).cast("double")
    if levels is not None:
        x = F.when(F.col(group).isin(*levels), x)
    groups = features.groupBy(*by, group).agg(
        F.count(x).alias("n"), F.avg(x).alias("m"), F.coalesce(F.var_samp(x), F.lit(0.0)).alias("v")
    )
    series = Window.partitionBy(*by)
    grand = F.try_divide(F.sum(F.col("n") * F.col("m")).over(series), F.sum("n").over(series))
    staged = groups.withColumn("_grand", grand)
    s = staged.groupBy(*by).agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_rows"),
        F.count(F.when(F.col("n") > 0, F.lit(1))).cast("int").alias("n_groups"),
        F.sum(F.col("n") * (F.col("m") - F.col("_grand")) ** 2).alias("_ssb"),
        F.sum(F.when(F.col("n") > 0, (F.col("n") - 1) * F.col("v"))).alias("_ssw"),
    )
    k = F.col("n_groups")
    n = F.col("n_rows")
    need = k >= 2 if levels is None else k == len(levels)
    defined = need & (n > k) & (F.col("_ssw") > 0)
    d1, d2 = (k - 1).cast("double"), (n - k).cast("double")
    f = F.when(defined, F.round((F.col("_ssb") / d1) / (F.col("_ssw") / d2), 12))
    out = s.withColumn("f_stat", f).withColumn("p_value", f_upper_tail_p(F.col("f_stat"), d1, d2))
    return out.select(*by, "n_rows", "n_groups", "f_stat", "p_value")


def anova_day_of_week(features: DataFrame, by: Sequence[str] = ("listener_id",)) -> DataFrame:
    """ANOVA over the fixed Monday..Sunday list; null unless all seven days are present."""
    return one_way_anova(features, "day_of_week", by, levels=WEEK_DAYS)


def anova_month(features: DataFrame, by: Sequence[str] = ("listener_id",)) -> DataFrame:
    """ANOVA over the month numbers observed, years merged."""
    return one_way_anova(features, "month", by)


def pairwise_tests(
    features: DataFrame, group: str, by: Sequence[str] = ("listener_id",), measure: str = "session_count"
) -> DataFrame:
    """Welch tests of ``measure`` between every two values of ``group`` per series, with Holm's correction.

    Columns: *by, ``<group>_a`` < ``<group>_b``, mean_diff (a minus b), t_stat, t_df, p_value and p_adjusted.
    Only the groups' counts, means and variances are paired, never their rows.  The test is null where a
    group has fewer than two rows or neither varies, and such pairs don't count for the correction.
    """
    x = F.col(measure).cast("double")
    moments = features.groupBy(*by, group).agg(F.count(x).alias("n"), F.avg(x).alias("m"), F.var_samp(x).alias("v"))
    sides = [moments.select(*by, *[F.col(c).alias(f"{c}_{side}") for c in (group, "n", "m", "v")]) for side in "ab"]
    pairs = sides[0].join(sides[1], list(by)).where(F.col(f"{group}_a") < F.col(f"{group}_b"))
    ea, eb = F.col("v_a") / F.col("n_a"), F.col("v_b") / F.col("n_b")
    defined = (F.col("n_a") >= 2) & (F.col("n_b") >= 2) & (ea + eb > 0)
    diff = F.col("m_a") - F.col("m_b")
    df = (ea + eb) * (ea + eb) / (ea * ea / (F.col("n_a") - 1) + eb * eb / (F.col("n_b") - 1))
    told = pairs.withColumns({"mean_diff": diff, "t_stat": F.when(defined, diff / F.sqrt(ea + eb)), "t_df": F.when(defined, df)})
    told = told.withColumn("p_value", student_t_two_sided_p(F.col("t_stat"), F.col("t_df")))
    series = Window.partitionBy(*by)
    rising = series.orderBy(F.asc_nulls_last("p_value"), f"{group}_a", f"{group}_b")
    left = F.count("p_value").over(series) - F.row_number().over(rising) + 1
    told = told.withColumn("_raised", F.col("p_value") * left)
    highest = F.max("_raised").over(rising.rowsBetween(Window.unboundedPreceding, 0))
    adjusted = F.when(F.col("p_value").isNotNull(), F.least(highest, F.lit(1.0)))
    return told.withColumn("p_adjusted", adjusted).select(
        *by, f"{group}_a", f"{group}_b", "mean_diff", "t_stat", "t_df", "p_value", "p_adjusted")
