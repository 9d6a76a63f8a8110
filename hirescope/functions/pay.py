"""Parse pay amounts from a posting's salary fields.

Most sources do not specify the pay period, so hourly and annual amounts are both used as is.
Only `annualized_pay` converts them, and only when the period is known.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, rint, when

from hirescope.functions.expressions import lookup
from hirescope.schemas import PAY_PERIOD_COLUMN
from hirescope.settings import PERIODS_PER_YEAR

_AMOUNT_PATTERN = r"\A[0-9]{1,12}(?:\.[0-9]{1,2})?\z"


def cents(text: Column) -> Column:
    """Parse a plain amount such as `70000` or `35.5` into integer cents; null for anything else."""
    return when(
        text.rlike(_AMOUNT_PATTERN), rint(text.try_cast("double") * 100).cast("long")
    )


def salary_midpoint(
    min_column: str = "salary_min", max_column: str = "salary_max"
) -> Column:
    """Return the salary range midpoint, summed in cents so that equal midpoints compare equal."""
    return (cents(col(min_column)) + cents(col(max_column))) / 200


def annualized_pay() -> Column:
    """Annualize the advertised pay; null if the pay period is unknown, as it is never inferred."""
    return salary_midpoint() * lookup(col(PAY_PERIOD_COLUMN), PERIODS_PER_YEAR, "int")
