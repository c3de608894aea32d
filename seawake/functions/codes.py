"""Ship type codes and categories."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A readable code is an optional sign and decimal digits, with white space and leading zeros ignored.
FISHING, CARGO, TANKER = (rf"^\s*[+]?0*{digits}\s*$" for digits in ("30", "7[0-9]", "8[0-9]"))


def ship_category(code: Column) -> Column:
    """Fishing for 30, Cargo for 70-79, Tanker for 80-89; everything else is Other.

    One match for each category keeps the generated code small enough to be compiled.
    """
    return (
        F.when(code.rlike(FISHING), F.lit("Fishing"))
        .when(code.rlike(CARGO), F.lit("Cargo"))
        .when(code.rlike(TANKER), F.lit("Tanker"))
        .otherwise(F.lit("Other"))
    )
