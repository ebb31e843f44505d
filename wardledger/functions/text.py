"""Column expressions for labels and category strings."""

import hashlib
import re
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    length,
    lit,
    octet_length,
    replace,
    rtrim,
    sha2,
    substring,
    translate,
    unhex,
    upper,
    when,
)

LABEL_ID_LENGTH = 24


def quoted(text: str) -> str:
    """Escape and quote a Python string as a Spark SQL string literal."""
    return "'" + re.sub(r"([\\'{])", r"\\\1", text) + "'"


def concat_ws_strict(
    separator: str, first: Column | str, *rest: Column | str
) -> Column:
    """Join strings with a separator. Unlike ``concat_ws``, return null if any input is null."""
    parts = [first]
    for part in rest:
        parts += [lit(separator), part]
    return concat(*parts)


def short_id(identifier: Column) -> Column:
    """Cast an ID to string and truncate it to ``LABEL_ID_LENGTH`` characters."""
    return substring(identifier.cast("string"), 1, LABEL_ID_LENGTH)


def display_label(
    name: Column | str,
    identifier: Column | str,
    suffix: Column | str | None = None,
    bare_when: Column | None = None,
) -> Column:
    """Format ``Name [id]`` or ``Name [id] - suffix``, or just the name if ``bare_when`` is true.

    Any null component makes the label null, so incomplete records are easy to detect.
    """
    label = concat(name, lit(" ["), identifier, lit("]"))
    if suffix is not None:
        label = concat_ws_strict(" - ", label, suffix)
    if bare_when is None:
        return label
    return when(bare_when, col(name) if isinstance(name, str) else name).otherwise(
        label
    )


def remove_token(text: Column | str, token: str) -> Column:
    """Remove all occurrences of a literal token from a string."""
    return replace(text, lit(token), lit(""))


def fold_case(text: Column | str) -> Column:
    """Uppercase ASCII letters and trim trailing spaces.

    Non-ASCII letters keep their case. ASCII-only strings use the much faster ``upper``.
    """
    trimmed = rtrim(text)
    return when(octet_length(text) == length(text), upper(trimmed)).otherwise(
        translate(trimmed, ascii_lowercase, ascii_uppercase)
    )


def hmac_sha256(secret: str, text: Column) -> Column:
    """Compute HMAC-SHA256 (RFC 2104) as lowercase hex, encoding the secret and text as UTF-8."""
    key, block_size = secret.encode(), hashlib.sha256().block_size
    key = (hashlib.sha256(key).digest() if len(key) > block_size else key).ljust(
        block_size, b"\0"
    )
    inner, outer = (lit(bytes(byte ^ pad for byte in key)) for pad in (0x36, 0x5C))
    return sha2(
        concat(outer, unhex(sha2(concat(inner, text.cast("binary")), 256))), 256
    )
