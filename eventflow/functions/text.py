"""String splitting and strict parsing as built-in column expressions.

Feeds in this domain are split the way ``String.split`` splits on the JVM: inner
and leading empty tokens are kept, trailing empty tokens are dropped, an empty
string yields one empty token and a string made only of separators yields none.
``F.split`` keeps trailing empties, so :func:`split_dropping_trailing` trims them
first.  Numbers and times are accepted only in their exact textual form; anything
else becomes null so the caller can route the row instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ``\z`` is the very end of a text; ``$`` would also match before a final line ending.
# Layout of camera and feed times: yyyy-MM-dd HH:mm:ss, UTC, whole seconds.
TIME_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
WHOLE_NUMBER_PATTERN = r"^[0-9]+\z"
SIGNED_INT_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_dropping_trailing(c, sep: str) -> Column:
    """Split at every occurrence of the character ``sep``, JVM ``String.split`` style.

    ``"a,,b,,"`` gives ``[a, "", b]``, ``",a"`` gives ``["", a]``, ``""`` gives
    ``[""]`` and ``",,"`` gives ``[]``.  A null string gives null.
    """
    if len(sep) != 1:
        raise ValueError("sep must be one character")
    c = _col(c)
    # Not a pattern: one that looks for separators at the end tries each run of them inside the line too.
    trimmed = F.rtrim(c, F.lit(sep))
    return (F.when(c == "", F.array(F.lit("")))
            .when(trimmed == "", F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, f"\\Q{sep}\\E", -1)))


def is_whole_number(c) -> Column:
    """True when the text is decimal digits only and fits a long; false for null."""
    return F.coalesce(whole_number(c).isNotNull(), F.lit(False))


def whole_number(c) -> Column:
    """The text as a long when it is decimal digits only (no sign, point or exponent)."""
    c = _col(c)
    return F.when(c.rlike(WHOLE_NUMBER_PATTERN), c.try_cast("long"))


def strict_int(c) -> Column:
    """The text as a 32-bit int when it is an optionally signed digit string, else null.

    Nothing is trimmed: ``" 12"`` is not a number here, unlike a plain cast.
    """
    c = _col(c)
    return F.when(c.rlike(SIGNED_INT_PATTERN), c.try_cast("int"))


def strict_long(c) -> Column:
    c = _col(c)
    return F.when(c.rlike(SIGNED_INT_PATTERN), c.try_cast("long"))


def strict_double(c) -> Column:
    """The text as a double when it is a plain decimal number, else null."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def exact_time_ms(c) -> Column:
    """Epoch milliseconds of a ``yyyy-MM-dd HH:mm:ss`` UTC text, null for any other form.

    The UTC offset is appended to the text before parsing, so the result does not
    depend on the session time zone; impossible dates (``2024-02-30``) give null.
    """
    c = _col(c)
    ts = F.try_to_timestamp(F.concat(c, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX"))
    return F.when(c.rlike(TIME_TEXT_PATTERN), F.unix_millis(ts))


def tuple_text(*parts) -> Column:
    """Render values as a tuple line ``(a,b,...)``."""
    return F.concat(F.lit("("), F.concat_ws(",", *[_col(p).cast("string") for p in parts]),
                    F.lit(")"))
