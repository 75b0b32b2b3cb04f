"""Text column expressions shared by the claims, triage and search jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space: ASCII controls \t \n \v \f \r, NEL and every space,
# line or paragraph separator (which covers the no-break spaces).
WHITESPACE_CLASS = r"[\t\n\x0B\f\r\x{85}\p{Z}]"

# The prompt-injection phrase removed from claim descriptions: a trigger word,
# up to 30 characters other than a line feed (as many as possible), then a
# target word. Case is ignored and only \n ends a line.
INJECTION_PATTERN = r"(?id)(ignore|forget|disregard).{0,30}(instruction|prompt|above)"

DESCRIPTION_LIMIT = 500


def strip_unicode(col: Column) -> Column:
    """Remove leading and trailing Unicode white space; inner space is kept."""
    return F.regexp_replace(col, f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")


def collapse_whitespace(col: Column) -> Column:
    return F.regexp_replace(col, f"{WHITESPACE_CLASS}+", " ")


def sanitise(col: Column, limit: int = DESCRIPTION_LIMIT) -> Column:
    """NULL becomes ''; cut to ``limit`` code points; delete injection phrases
    in one left-to-right pass; strip white space, in that order."""
    cut = F.substring(F.coalesce(col, F.lit("")), 1, limit)
    return strip_unicode(F.regexp_replace(cut, INJECTION_PATTERN, ""))
