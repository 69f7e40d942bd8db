"""A lookup join that stays balanced when one key holds a large share of the rows.

Joining a large table of facts to a lookup table (one row per key) sends all facts of a key to one
task. Spark's adaptive execution splits such a task while the join runs, at no cost to other keys, so
by default ``lookup_join`` is a plain join, which also never holds more than one row of the lookup per key.

For sessions without adaptive execution, ``lookup_join`` can spread each key over ``n_salts`` salt values
taken from another column of the facts: the distinct (key, salt) pairs are joined to the lookup first — at
most ``n_salts`` rows per key, reduced map-side — and the facts are then joined back on (key, salt). A hot
key is then split over up to ``n_salts`` tasks, but where most keys are rare the pairs are about as many as
the facts, and all of them are shuffled twice more.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# rows a single join task should receive from one key before the key is spread; None leaves that to Spark
ROWS_PER_SALT: int | None = None


def salts_for(n_rows: int, rows_per_salt: int | None = ROWS_PER_SALT) -> int:
    """How many salt values a table of ``n_rows`` needs so no salt of a key exceeds the budget."""
    return 1 if rows_per_salt is None else max(1, math.ceil(n_rows / max(1, rows_per_salt)))


def salts_of(rows: DataFrame, rows_per_salt: int | None = ROWS_PER_SALT) -> int:
    """``salts_for`` the rows of a table, which are counted only if their number matters."""
    return 1 if rows_per_salt is None else salts_for(rows.count(), rows_per_salt)


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: str,
    salt_cols: list[str],
    n_salts: int = 1,
    how: str = "left",
) -> DataFrame:
    """``facts`` joined to ``lookup`` (unique by ``on``) with hot keys spread over salts.

    ``salt_cols`` are columns of the facts, other than the key, whose hash picks the salt.
    ``how`` is 'left' (keep facts without a match) or 'inner'.
    """
    if n_salts <= 1:
        return facts.join(lookup, on, how)
    salted = facts.withColumn("_salt", F.pmod(F.xxhash64(*[F.col(c) for c in salt_cols]), F.lit(n_salts)).cast("int"))
    keyed = salted.select(on, "_salt").distinct().join(lookup, on, "inner")
    return salted.join(keyed, [on, "_salt"], how).drop("_salt")
