"""Classification of edits into Bot and Human."""

from pyspark.sql import Column
from pyspark.sql import functions as F

BOT = "Bot"
HUMAN = "Human"


def is_true(flag: Column) -> Column:
    """True only for a true flag; false and null both give false."""
    return F.coalesce(flag, F.lit(False))


def edit_type(flag: Column, true_label: str = BOT, other_label: str = HUMAN) -> Column:
    """``Bot`` when the flag is true, ``Human`` when it is false or null; never null."""
    return F.when(is_true(flag), F.lit(true_label)).otherwise(F.lit(other_label))
