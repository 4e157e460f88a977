"""Word shingles as Spark expressions, so that no row leaves the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normal_words(text: Column) -> Column:
    """The runs of letters and digits of a text in lower case; null and empty texts have none."""
    plain = F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " "))
    return F.filter(F.split(plain, " "), lambda w: w != "")


def shingles(words: Column, size: int) -> Column:
    """Hashes of all ``size``-word shingles of an array column, or of a shorter array as a whole."""

    def own(w: Column) -> Column:
        places = F.sequence(F.lit(0), F.greatest(F.size(w) - size, F.lit(0)))
        hashes = F.transform(places, lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(size)]))
        return F.when(F.size(w) > 0, hashes).otherwise(F.array().cast("array<bigint>"))

    return F.get(F.transform(F.array(words), own), F.lit(0))  # bound to a variable, the words are made once a row
