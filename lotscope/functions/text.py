"""Text helpers shared by the parsers and the key-file readers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.isspace() treats as white space; Java's \s alone
# misses the Unicode ones (no-break space, ideographic space, separators).
WHITE_SPACE_CLASS = (
    "[\\t\\n\\x0b\\x0c\\r\\x1c-\\x1f \\x85\\xa0\\u1680\\u2000-\\u200a"
    "\\u2028\\u2029\\u202f\\u205f\\u3000]"
)


def strip_space(col: Column) -> Column:
    """Strip Unicode white space at both ends (NULL stays NULL)."""
    return F.regexp_replace(col, f"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$", "")


def is_blank(col: Column) -> Column:
    """True for NULL, empty or white-space-only text."""
    return col.isNull() | F.regexp_like(col, F.lit(f"^{WHITE_SPACE_CLASS}*$"))


def form_encode(col: Column) -> Column:
    """URL form encoding: keep ASCII letters, digits and ``_.-~``, space as ``+``.

    Spark's ``url_encode`` follows Java's encoder, which keeps ``*`` and
    escapes ``~``; both are patched so the result matches the common
    form-encoding rule (every other UTF-8 byte becomes upper-case ``%XX``).
    """
    encoded = F.url_encode(col)
    return F.replace(F.replace(encoded, F.lit("*"), F.lit("%2A")), F.lit("%7E"), F.lit("~"))
