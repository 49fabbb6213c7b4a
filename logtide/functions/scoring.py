"""The hand-set default scoring rule, score bands and alert routes.

The default rule is a fixed rule, not a model:
points = 10 + severity points + CPU points, ai_score = points / 100, where
severity points are CRITICAL 50, ERROR 30, WARNING 15, anything else 0 (exact,
case-sensitive), and CPU points are floor(c * 3 / 10) for cpu_usage c clamped
to [0, 100], with NULL or NaN counting 0.  Scores therefore lie in [0.1, 0.9].
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Severity points of the default rule.
SEVERITY_POINTS = {"CRITICAL": 50, "ERROR": 30, "WARNING": 15}
BASE_POINTS = 10

LOW_BAND = 0.5    # from here a score is an ANOMALY
HIGH_BAND = 0.7   # from here a score is a CRITICAL_ANOMALY


def default_points(severity: Column, cpu_usage: Column) -> Column:
    """Integer points of the default rule."""
    sev = F.lit(0)
    for name, pts in reversed(list(SEVERITY_POINTS.items())):
        sev = F.when(severity == F.lit(name), F.lit(pts)).otherwise(sev)
    cpu = F.when(cpu_usage.isNull() | F.isnan(cpu_usage), F.lit(0)).otherwise(
        F.floor(F.least(F.greatest(cpu_usage, F.lit(0.0)), F.lit(100.0)) * 3 / 10).cast("int"))
    return F.lit(BASE_POINTS) + sev + cpu


def default_score(severity: Column, cpu_usage: Column) -> Column:
    """ai_score of the default rule, in [0.1, 0.9]."""
    return default_points(severity, cpu_usage).cast("double") / F.lit(100.0)


def band_label(score: Column, low: float = LOW_BAND, high: float = HIGH_BAND) -> Column:
    """NORMAL below ``low``, ANOMALY from ``low``, CRITICAL_ANOMALY from ``high``.

    NULL and NaN scores are NORMAL (Spark orders NaN above every number, so it is
    excluded explicitly).
    """
    valid = score.isNotNull() & ~F.isnan(score)
    return (F.when(valid & (score >= F.lit(high)), F.lit("CRITICAL_ANOMALY"))
            .when(valid & (score >= F.lit(low)), F.lit("ANOMALY"))
            .otherwise(F.lit("NORMAL")))


def alert_route(severity: Column, category: Column) -> Column:
    """'critical', 'anomaly' or 'none' from severity and AI label; NULL matches nothing."""
    return (F.when((severity == F.lit("CRITICAL")) | (category == F.lit("CRITICAL_ANOMALY")), F.lit("critical"))
            .when(category == F.lit("ANOMALY"), F.lit("anomaly"))
            .otherwise(F.lit("none")))
