"""English term normalisation for full-text claim search.

Text and queries go through the same column expression: Unicode lower case,
split into runs of letters and digits, English stop words removed, and a
short list of suffix rules applied. The suffix rules are a light stemmer in
the spirit of the first steps of Porter's algorithm, not a full Snowball
stemmer, so matches are approximate in the same direction (plural and
-ing/-ed forms meet their stems).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# English stop words (the common 127-word list used by full-text engines).
STOP_WORDS = (
    "i me my myself we our ours ourselves you your yours yourself yourselves he him his himself she her hers "
    "herself it its itself they them their theirs themselves what which who whom this that these those am is "
    "are was were be been being have has had having do does did doing a an the and but if or because as until "
    "while of at by for with about against between into through during before after above below to from up "
    "down in out on off over under again further then once here there when where why how all any both each "
    "few more most other some such no nor not only own same so than too very s t can will just don should now"
).split()

TOKEN = r"[\p{L}\p{N}]+"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _singular(t: Column) -> Column:
    return (F.when(t.rlike("(ss|x|ch|sh)es$"), F.regexp_replace(t, "es$", ""))
            .when(t.endswith("ies"), F.regexp_replace(t, "ies$", "i"))
            .when(t.endswith("ss"), t)
            .when(t.endswith("s") & (F.length(t) > 3), F.regexp_replace(t, "s$", ""))
            .otherwise(t))


def _without_verb_ending(t: Column) -> Column:
    def single(verbal: Column) -> Column:
        last = F.right(verbal, F.lit(1))
        return F.when((verbal != t) & (last == F.substring(verbal, -2, 1)) & ~last.isin("l", "s", "z"),
                      F.substring(verbal, F.lit(1), F.length(verbal) - 1)).otherwise(verbal)

    return _once(F.when(t.rlike("[aeiouy].*ing$") & (F.length(t) > 5), F.regexp_replace(t, "ing$", ""))
                 .when(t.rlike("[aeiouy].*ed$") & (F.length(t) > 4), F.regexp_replace(t, "ed$", ""))
                 .otherwise(t), single)


def _without_last_vowel(t: Column) -> Column:
    return (F.when(t.rlike("[aeiou].*y$"), F.regexp_replace(t, "y$", "i"))
            .when(F.length(t) > 3, F.regexp_replace(t, "e$", "")).otherwise(t))


def _stem(t: Column) -> Column:
    return _once(_once(_singular(t), _without_verb_ending), _without_last_vowel)


def normalised_terms(text: Column) -> Column:
    """Distinct normalised terms of a text column (NULL text has none)."""
    tokens = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(TOKEN), 0)
    stop = F.array(*[F.lit(w) for w in STOP_WORDS])
    kept = F.filter(tokens, lambda w: ~F.array_contains(stop, w))
    return F.array_distinct(F.transform(kept, _stem))
