"""Workforce summaries and distance profiles."""

from __future__ import annotations


from cabwise.operators import profiling as prof
from cabwise.plans import inputs


def workforce_kpis(spark, root, threshold=7.0):
    return prof.workforce_kpis(inputs.current(spark, root), threshold)


def category_distribution(spark, root):
    return prof.category_distribution(inputs.current(spark, root))


def hub_shift_summary(spark, root):
    return prof.hub_shift_summary(inputs.users(spark, root))


def distance_stats(spark, root):
    return prof.distance_stats(inputs.users(spark, root))


def hub_shift_crosstab(spark, root):
    return prof.hub_shift_crosstab(inputs.current(spark, root), inputs.hubs(spark, root))


def column_profile(spark, root):
    cur = inputs.current(spark, root)
    att = inputs.attendance(spark, root)
    return prof.column_profile(
        [("staff", cur, ["predicted_extension_minutes", "tenure_days", "home_lat", "home_lon"]), ("attendance", att, ["overtime_minutes"])]
    )


def distance_outliers(spark, root, q=0.99):
    return prof.distance_outliers(inputs.users(spark, root), q)


def approx_distance_quantiles(spark, root, accuracy=10000):
    return prof.approx_distance_quantiles(inputs.users(spark, root), accuracy)


def hub_load(spark, root):
    return prof.hub_load(inputs.users(spark, root), inputs.hubs(spark, root))


