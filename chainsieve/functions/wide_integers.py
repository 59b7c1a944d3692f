"""Exact sums of 256-bit amounts, which exceed Spark's maximum decimal precision.

Each amount is split into four 20-digit limbs. Limbs are summed as ordinary decimals, which leaves headroom
for 10^18 terms and allows partial aggregation before the shuffle. Carries are propagated once per result.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_PATTERN = r"\A[0-9]{1,78}\z"
LIMBS = 4
LIMB_DIGITS = 20


def split_limbs(digits: Column) -> list[Column]:
    """Split a string matching `AMOUNT_PATTERN` into limbs, most significant first."""
    padded = F.lpad(digits, LIMBS * LIMB_DIGITS, "0")
    return [
        padded.substr(1 + i * LIMB_DIGITS, LIMB_DIGITS).try_cast("decimal(38,0)")
        for i in range(LIMBS)
    ]


def _propagate_carry(limbs: Column) -> Column:
    """Reduce limbs, least significant first, to a struct of ``digits`` and a final, possibly negative, ``carry``."""
    base = F.lit(str(10**LIMB_DIGITS)).cast("decimal(21,0)")

    def add_limb(acc: Column, limb: Column) -> Column:
        total = limb + acc["carry"]
        remainder = F.pmod(total, base)
        digits = F.concat(
            F.lpad(remainder.cast("string"), LIMB_DIGITS, "0"), acc["digits"]
        )
        return F.struct(
            F.call_function("div", total - remainder, base).alias("carry"),
            digits.alias("digits"),
        )

    return F.aggregate(limbs, F.expr("struct(0L AS carry, '' AS digits)"), add_limb)


def join_limbs(limbs: Sequence[Column]) -> Column:
    """Combine limb sums into a decimal string. Each sum may be negative or exceed the limb width."""
    little_endian = F.array(*reversed(limbs))
    is_negative = _propagate_carry(little_endian)["carry"] < 0
    magnitude = _propagate_carry(
        F.when(is_negative, F.transform(little_endian, lambda limb: -limb)).otherwise(
            little_endian
        )
    )
    digits = F.ltrim(
        F.concat(magnitude["carry"].cast("string"), magnitude["digits"]), F.lit("0")
    )
    return F.concat(
        F.when(is_negative, "-").otherwise(""),
        F.coalesce(F.nullif(digits, F.lit("")), F.lit("0")),
    )
