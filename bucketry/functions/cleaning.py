"""Column expressions that clean value lists and parse request parameters.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation on the executors; nothing is evaluated in Python per row.

List cleaning follows the service's rules, in this order (the order changes
the result):

1. line ends: CRLF, then each lone CR, become LF;
2. split at LF, dropping all empty lines at the end (a payload of only line
   ends gives no lines, an empty payload gives one empty line);
3. strip characters U+0000..U+0020 from both ends of each line (U+00A0 stays);
4. lower-case;
5. keep distinct lines (the *normalized* values);
6. URL-decode each normalized line as form data: ``+`` is a space, ``%XX`` is
   one UTF-8 byte, invalid UTF-8 becomes U+FFFD, and a ``%`` that is not
   followed by two hex digits makes the decoded value null.  Decoding is last:
   nothing is trimmed, lower-cased or de-duplicated after it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The three actions the service knows, by their lower-cased names.
ACTION_ADD = "bucket-add"
ACTION_DELETE = "bucket-delete"
ACTION_REPLACE = "bucket-replace"
KNOWN_ACTIONS = (ACTION_ADD, ACTION_DELETE, ACTION_REPLACE)

# Error ids reported by the service, in the order its checks apply.
ERR_UNKNOWN_ACTION = "ACTION_UNKNOWN_ACTION_TYPE"
ERR_INVALID_PARAMETERS = "ACTION_BUCKET_INVALID_BUCKET_PARAMETERS"
ERR_SQL = "ACTION_BUCKET_SQL_BUCKET_ERROR"

# Human-readable messages that go with the error ids.
ERROR_MESSAGES = {
    ERR_UNKNOWN_ACTION: "unknown action type",
    ERR_INVALID_PARAMETERS: "missing or invalid bucket_id, or an empty value list",
    ERR_SQL: "the bucket could not be changed: malformed escape or values that collide after decoding",
}

# Characters stripped from both ends of a list line: U+0000 through U+0020.
EDGE_CHARACTERS = "".join(chr(code) for code in range(0x21))

# A bucket id is an optional sign followed by ASCII digits only.
BUCKET_ID_PATTERN = r"\A[+-]?[0-9]+\z"

# A percent sign that does not start a two-hex-digit escape.
MALFORMED_ESCAPE_PATTERN = r"%(?![0-9A-Fa-f]{2})"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unify_line_ends(payload: Column | str) -> Column:
    """CRLF, then every lone CR, become LF (one left-to-right pass does both)."""
    return F.regexp_replace(_col(payload), r"\r\n?", "\n")


def split_lines(payload: Column | str) -> Column:
    """Split a payload into raw lines with the JDK's trailing-empty rule.

    Trailing empty lines are dropped, leading and inner ones are kept.  An
    empty payload gives ``[""]``; a payload of only line ends gives ``[]``;
    null stays null.
    """
    unified = unify_line_ends(payload)
    stripped = F.regexp_replace(unified, r"\n+\z", "")
    return (
        F.when(unified == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, "\n", -1))
    )


def trim_edges(value: Column | str) -> Column:
    """Strip U+0000..U+0020 from both ends (a no-break space is kept)."""
    return F.btrim(_col(value), F.lit(EDGE_CHARACTERS))


def normalized_lines(payload: Column | str) -> Column:
    """Distinct cleaned lines of a payload, before URL-decoding (array<string>)."""
    return F.array_distinct(
        F.transform(split_lines(payload), lambda line: F.lower(trim_edges(line)))
    )


def decode_value(normalized: Column | str) -> Column:
    """Form-decode one normalized line; null when an escape is malformed."""
    c = _col(normalized)
    return F.when(c.rlike(MALFORMED_ESCAPE_PATTERN), F.lit(None).cast("string")).otherwise(
        F.try_url_decode(c)
    )


def decoded_values(lines: Column | str) -> Column:
    """URL-decode every normalized line of an array, keeping order and repeats."""
    return F.transform(_col(lines), decode_value)


def parse_bucket_id(raw: Column | str) -> Column:
    """Bucket id as BIGINT: optional sign and ASCII digits that fit 64 bits, else null."""
    c = _col(raw)
    return F.when(c.rlike(BUCKET_ID_PATTERN), c.try_cast("bigint"))


def param(params: Column | str, key: str) -> Column:
    """Value of one request parameter by its exact key, null when missing."""
    return F.try_element_at(_col(params), F.lit(key))


def env_of(params: Column | str) -> Column:
    """'dev' exactly when the isdev parameter is the string '1', else 'prod'."""
    return F.when(param(params, "isdev") == F.lit("1"), F.lit("dev")).otherwise(F.lit("prod"))


def known_action(action: Column | str) -> Column:
    """The lower-cased action when it is one of the three known ones, else null.

    The text is not trimmed, so ``' bucket-add'`` is unknown.
    """
    lowered = F.lower(_col(action))
    return F.when(lowered.isin(*KNOWN_ACTIONS), lowered)
