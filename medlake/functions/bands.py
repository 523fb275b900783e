"""Age bands and BMI categories used by the cost reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Age bands, bounds inclusive; every other age (negative, over 65, NULL)
# falls into the open band.
AGE_BANDS = [(0, 18, "0-18"), (19, 35, "19-35"), (36, 50, "36-50"), (51, 65, "51-65")]
OPEN_AGE_BAND = "66+"

# BMI categories by upper bound (exclusive); NULL and larger values are the
# last category.
BMI_CATEGORIES = [(18.5, "Underweight"), (25.0, "Normal weight"), (30.0, "Overweight")]
TOP_BMI_CATEGORY = "Obesity"


def age_group(age: Column, unknown_label: str | None = None) -> Column:
    """Age band label; ``unknown_label`` (if given) replaces the open band for
    NULL and negative ages."""
    expr = None
    for lo, hi, label in AGE_BANDS:
        cond = age.between(lo, hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    if unknown_label is not None:
        expr = expr.when(age.isNull() | (age < 0), unknown_label)
    return expr.otherwise(OPEN_AGE_BAND)


def bmi_category(bmi: Column, unknown_label: str | None = None) -> Column:
    """BMI category label; ``unknown_label`` (if given) replaces it for NULL."""
    expr = None
    if unknown_label is not None:
        expr = F.when(bmi.isNull(), unknown_label)
    for bound, label in BMI_CATEGORIES:
        expr = F.when(bmi < bound, label) if expr is None else expr.when(bmi < bound, label)
    return expr.otherwise(TOP_BMI_CATEGORY)
