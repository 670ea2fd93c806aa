"""Column functions that turn RAW text into typed values, and back.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.  Spark's JSON reader hands non-string JSON tokens over as
their JSON text; a bare ``NaN``/``Infinity`` literal comes back quoted, so it
is unquoted before casting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON number literals that Spark's JSON reader returns with quotes.
_QUOTED_SPECIALS = ('"NaN"', '"Infinity"', '"-Infinity"')

# Observation hours are written as yyyy-MM-ddTHH:mm, in UTC.
HOUR_PATTERN = "yyyy-MM-dd'T'HH:mm"

# ISO 8601 date-time with a mandatory offset or Z.
_ISO_WITH_OFFSET = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})$"


def json_text(text: Column) -> Column:
    """A value's JSON text as Spark's reader hands it over, with the quotes
    it adds around bare ``NaN``/``Infinity`` literals removed."""
    return F.when(text.isin(*_QUOTED_SPECIALS), F.regexp_replace(text, '"', "")).otherwise(text)


def as_double(text: Column) -> Column:
    """Numeric text as double; NaN and infinities kept; anything else NULL."""
    return json_text(text).try_cast("double")


def as_hour(text: Column) -> Column:
    """``yyyy-MM-ddTHH:mm`` text as a UTC timestamp, else NULL."""
    return F.try_to_timestamp(text, F.lit(HOUR_PATTERN))


def as_instant(text: Column) -> Column:
    """ISO 8601 text with an offset or ``Z`` as a timestamp, else NULL."""
    return F.when(text.rlike(_ISO_WITH_OFFSET), F.try_to_timestamp(text))


def as_date(text: Column) -> Column:
    """``yyyy-MM-dd`` text as a date, else NULL."""
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(text, "yyyy-MM-dd"))


def temperature_band(temperature: Column) -> Column:
    """``cold`` below 15, ``mild`` below 25, else ``hot`` (NULL and NaN too)."""
    return (
        F.when(temperature < 15, F.lit("cold"))
        .when(temperature < 25, F.lit("mild"))
        .otherwise(F.lit("hot"))
    )


def plain_decimal(value: Column) -> Column:
    """A double as the shortest decimal that reads back as the same value,
    with at least one digit after the point and no exponent.

    Spark writes 1e-3 <= |x| < 1e7 in that form already and other values as
    ``d.dddE±n``; those digits are moved around the point as text, which is
    exact for every finite double (subnormals and the largest values too)."""
    text = value.cast("string")
    pattern = r"^(-?)(\d)\.(\d+)E(-?\d+)$"
    sign = F.regexp_extract(text, pattern, 1)
    digits = F.regexp_replace(
        F.concat(F.regexp_extract(text, pattern, 2), F.regexp_extract(text, pattern, 3)),
        "0+$", "",
    )
    digits = F.when(digits == "", F.lit("0")).otherwise(digits)
    point = F.regexp_extract(text, pattern, 4).cast("int") + 1
    n = F.length(digits)
    plain = (
        F.when(point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits))
        .when(point >= n, F.concat(digits, F.repeat(F.lit("0"), point - n), F.lit(".0")))
        .otherwise(F.concat(F.substring(digits, F.lit(1), point), F.lit("."),
                            F.substring(digits, point + 1, F.length(digits))))
    )
    return F.when(text.rlike(pattern), F.concat(sign, plain)).otherwise(text)


def url_decode_or_keep(key: Column) -> Column:
    """Form-decode a key ('+' is a space, %XX a byte, bytes read as UTF-8).

    A malformed escape or bytes that are not UTF-8 leave the key as given.
    The JVM decoder replaces invalid UTF-8 with U+FFFD instead of failing, so
    the decoded text carrying more replacement characters than the key
    itself spells (literally or as %EF%BF%BD) marks invalid bytes."""
    decoded = F.try_url_decode(key)
    replacement = "\ufffd"

    def occurrences(text: Column, part: str) -> Column:
        return (F.length(text) - F.length(F.replace(text, F.lit(part), F.lit("")))) / len(part)

    spelled = occurrences(key, replacement) + occurrences(F.lower(key), "%ef%bf%bd")
    introduced = occurrences(decoded, replacement) > spelled
    return F.when(decoded.isNull() | introduced, key).otherwise(decoded)


def utc_iso(ts: Column) -> Column:
    """A timestamp as ISO 8601 text in UTC with an explicit +00:00 offset."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'")
