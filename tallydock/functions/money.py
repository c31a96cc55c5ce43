"""Money is summed as decimals, so totals are exact and don't depend on how rows are partitioned."""

from pyspark.sql import Column
from pyspark.sql import functions as F

TOTAL_TYPE = "decimal(28,2)"
GRAND_TOTAL_TYPE = "decimal(38,2)"


def coalesce_zero(amount: str, data_type: str = GRAND_TOTAL_TYPE) -> Column:
    """Cast the SQL expression `amount` to `data_type`, replacing null with 0."""
    return F.expr(f"cast(coalesce({amount}, 0) AS {data_type})")


def sum_or_zero(
    amount: str, data_type: str = GRAND_TOTAL_TYPE, where: str = "true"
) -> Column:
    """Sum a SQL expression over the rows matching `where`, returning 0 if there are no non-null values."""
    return coalesce_zero(f"sum(if({where}, {amount}, NULL))", data_type)
