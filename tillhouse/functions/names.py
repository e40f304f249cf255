"""Name normalisation for matching different spellings of a person's name."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    translate,
    upper,
)

# Maps accented lowercase Latin, Greek and Cyrillic letters to their base letters.
_UNACCENTED_LETTERS = {
    letter: unicodedata.normalize("NFD", letter)[0]
    for letter in map(chr, [*range(0x00C0, 0x0500), *range(0x1E00, 0x2000)])
    if letter.islower() and unicodedata.normalize("NFD", letter) != letter
}

# Matches combining diacritics and trailing delivery notes: `c/o ...` or `(...`.
_NOISE_PATTERN = r"(?s)\p{InCombiningDiacriticalMarks}|\sc/o\s.*|\s\(.*"


def name_key(name: Column) -> Column:
    """Build a match key of sorted, lowercase, unaccented tokens: `Dalvelund, Raléa` becomes `dalvelund ralea`.

    A name without letters or digits is returned unchanged.
    """
    unaccented = translate(
        lower(upper(name)),
        "".join(_UNACCENTED_LETTERS),
        "".join(_UNACCENTED_LETTERS.values()),
    )
    tokens = regexp_extract_all(
        regexp_replace(unaccented, _NOISE_PATTERN, ""), lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    return coalesce(nullif(array_join(sort_array(tokens), " "), lit("")), name)
