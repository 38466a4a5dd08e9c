"""Labels the graph store derives from profile fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Gender values the graph store reads as male; everything else, null included, is female.
MALE_SPELLINGS = ["Male", "male"]


def gender_label(col: Column | str) -> Column:
    """The two-valued gender label: ``Male`` for exactly ``Male`` or ``male``, else ``Female``.

    Case and blanks matter, so ``MALE`` and `` Male`` are ``Female``.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isin(*MALE_SPELLINGS), F.lit("Male")).otherwise(F.lit("Female"))
