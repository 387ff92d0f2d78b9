"""Text normalisation and validation expressions used by the quality reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_lower(c: Column | str) -> Column:
    """Remove leading and trailing white space (any of Unicode's) and lower-case."""
    return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


def collapse_spaces_lower(c: Column | str) -> Column:
    """The same, and inner runs of white space become one space."""
    return F.regexp_replace(trim_lower(c), r"(?U)\s+", " ")


def isbn13_status(isbn: Column) -> tuple[Column, Column]:
    """Classify an ISBN-13 and return ``(status, normalised digits or NULL)``.

    Hyphens and spaces are removed first. The check digit rule weights the
    thirteen digits alternately 1 and 3 and requires the sum to be a multiple of 10.
    """
    norm = F.regexp_replace(isbn, r"[- ]", "")
    digits = F.split(norm, "")
    weighted = F.aggregate(
        F.sequence(F.lit(0), F.lit(12)),
        F.lit(0),
        lambda acc, i: acc + F.element_at(digits, i + 1).cast("int") * F.when(i % 2 == 0, 1).otherwise(3),
    )
    well_formed = norm.rlike(r"\A[0-9]{13}\z")
    status = (
        F.when(isbn.isNull() | (norm == ""), F.lit("missing"))
        .when(~well_formed, F.lit("malformed"))
        .when(weighted % 10 != 0, F.lit("bad_check_digit"))
        .otherwise(F.lit("valid"))
    )
    normalised = F.when(status.isin("valid", "bad_check_digit"), norm)
    return status, normalised
