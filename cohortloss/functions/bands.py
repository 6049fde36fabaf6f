"""Credit-score bands and risk grades.

A band is derived from an origination score with inclusive ranges; each graded
band maps to a risk grade from 5 (weakest) to 1 (strongest).  Scores below 600
form the ungraded band ``<600``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Band labels from the weakest to the strongest score range.
BANDS = ["<600", "600-649", "650-699", "700-749", "750-799", "800+"]
# Graded bands, weakest first.
GRADED_BANDS = ["600-649", "650-699", "700-749", "750-799", "800+"]
# Risk grade of each graded band; ``<600`` has no grade.
BAND_GRADES = {"600-649": 5, "650-699": 4, "700-749": 3, "750-799": 2, "800+": 1}
# What each risk grade is called in reports.
GRADE_LABELS = {5: "Very High Risk", 4: "High Risk", 3: "Medium Risk", 2: "Low Risk", 1: "Very Low Risk"}


def band_of(score: Column, null_band: str | None = None) -> Column:
    """Band of a score: <600, 600-649, 650-699, 700-749, 750-799, 800+.

    A null score yields ``null_band`` (null by default).
    """
    banded = (
        F.when(score >= 800, F.lit("800+"))
        .when(score >= 750, F.lit("750-799"))
        .when(score >= 700, F.lit("700-749"))
        .when(score >= 650, F.lit("650-699"))
        .when(score >= 600, F.lit("600-649"))
        .otherwise(F.lit("<600"))
    )
    return F.when(score.isNull(), F.lit(null_band)).otherwise(banded)


def grade_of(band: Column) -> Column:
    """Risk grade of a band label, null for ``<600`` or unknown labels."""
    expr = F.lit(None).cast("int")
    for label, grade in BAND_GRADES.items():
        expr = F.when(band == label, F.lit(grade)).otherwise(expr)
    return expr.cast("int")


def label_of(grade: Column) -> Column:
    """What a risk grade is called, null for none."""
    return F.create_map(*[F.lit(x) for pair in GRADE_LABELS.items() for x in pair])[grade]
