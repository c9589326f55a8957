"""Column expressions for rates and confidence intervals."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reachmill.functions import ColumnOrName, as_column


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Compute a percentage, rounded half-even to two decimal places in double precision."""
    return F.rint(F.try_divide(numerator, denominator) * 100 * 100) / 100


def wilson_interval(
    successes: ColumnOrName, trials: ColumnOrName, z: float = 1.96
) -> tuple[Column, Column]:
    """Return the lower and upper bounds of the Wilson score interval.

    The lower bound is exactly 0 if no trials succeed; the upper bound is exactly 1 if all do.
    """
    successes = as_column(successes)
    trials = as_column(trials)
    centre = successes + z * z / 2
    margin = F.sqrt(successes / trials * (trials - successes) + z * z / 4) * z
    denominator = trials + z * z
    return (
        F.when(successes == 0, 0.0).otherwise((centre - margin) / denominator),
        F.when(successes == trials, 1.0).otherwise((centre + margin) / denominator),
    )
