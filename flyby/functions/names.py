"""Object name standardisation.

Feed names look like ``"179200 Dorolax (1943 SR19)"`` or ``"(2021 HG102)"``.  The stored
name is the leftmost match of four decimal digits, one space and one word; a name without
a match is kept as it is.  The match is not anchored to a word start, so
``"99942 Velarin (2004 MN4)"`` becomes ``"9942 Velarin"``: stored names have always been
cleaned this way and joins against them rely on it.  Digits and word characters cover all
of Unicode, so accented names keep their letters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Four decimal digits, a space, then one or more Unicode letters, digits or underscores.
NAME_PATTERN = r"\p{Nd}{4} [\p{L}\p{N}_]+"


def clean_name(name: Column | str) -> Column:
    """The standardised ``'YYYY identifier'`` form of ``name``, else ``name`` unchanged."""
    c = F.col(name) if isinstance(name, str) else name
    return F.coalesce(F.regexp_substr(c, F.lit(NAME_PATTERN)), c)
