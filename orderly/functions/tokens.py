"""Splitting text lines into tokens on single spaces."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def space_tokens(line: Column) -> Column:
    """Tokens of a line as an array of strings.

    Only U+0020 separates.  An empty line gives one empty token; a line of
    only spaces gives none; any other line, with trailing spaces removed, is
    split at every single space, so leading and doubled spaces give empty
    tokens.  Tabs, carriage returns, punctuation, case and Unicode forms stay
    inside tokens.  This is the JVM ``String.split(" ")`` rule.
    """
    trimmed = F.rtrim(line, F.lit(" "))
    return (F.when(line == F.lit(""), F.array(F.lit("")))
            .when(trimmed == F.lit(""), F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ", -1)))
