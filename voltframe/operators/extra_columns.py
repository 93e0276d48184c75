"""Types of the additional columns that scraped tables carry beside the plant fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltframe.functions.capacity import megawatts, plain_number
from voltframe.functions.matching import strict_power_like
from voltframe.functions.text import strip_space


def _readings(text: Column) -> dict[str, Column]:
    """The text as each type, null where it does not fit; a tie goes to the first type."""
    return {
        "long": F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("long")),
        "double": plain_number(text),
        "date": F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), text.try_cast("date")),
        "capacity": F.when(strict_power_like(text), megawatts(text)),
    }


def _fits(text: Column) -> dict[str, Column]:
    """Whether the text fits each type. A capacity fits by its unit, even if no number can be read from it."""
    return {kind: strict_power_like(text) if kind == "capacity" else value.isNotNull() for kind, value in _readings(text).items()}


def extra_values(plants: DataFrame, *keep: str) -> DataFrame:
    """One row per additional column of each plant row: the columns ``keep``, Column and its trimmed text, null if blank."""
    text = strip_space("value")
    return plants.select(*keep, F.explode("extra").alias("Column", "value")).withColumn("value", F.when(text != "", text))


def column_types(values: DataFrame) -> DataFrame:
    """The type that most values of each column fit, 'string' if fewer than half do, and the values that don't fit it.

    A column without values has no type. Counts are combined before the shuffle, so a frequent column is no hot key.
    """
    fits = _fits(F.col("value"))
    counts = values.groupBy("Column").agg(F.count("value").alias("Values"), *[F.count_if(fit).alias(kind) for kind, fit in fits.items()])
    most = F.greatest(*fits)
    best = F.coalesce(*[F.when(F.col(kind) == most, kind) for kind in fits])
    typed = 2 * most >= F.col("Values")
    return counts.select("Column", F.when(F.col("Values") > 0, F.when(typed, best).otherwise("string")).alias("Type"),
                         "Values", F.when(typed, F.col("Values") - most).otherwise(0).alias("Exceptions"))


def typed_values(values: DataFrame, types: DataFrame) -> DataFrame:
    """Each value in its column's type, capacities in MW, as a variant; Exception keeps the text of values that don't fit.

    One row per value holds any number of columns, also those whose names differ in case only.
    """
    value = F.col("value").cast("variant")
    fitting = F.lit(True)
    for kind, reading in _readings(F.col("value")).items():
        value = F.when(F.col("Type") == kind, reading.cast("variant")).otherwise(value)
        fitting = F.when(F.col("Type") == kind, reading.isNotNull()).otherwise(fitting)
    return (values.where(F.col("value").isNotNull()).join(types.select("Column", "Type"), "Column")
            .withColumns({"Exception": F.when(~fitting, F.col("value")), "value": F.when(fitting, value)})
            .withColumnRenamed("value", "Value"))
