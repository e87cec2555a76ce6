"""Name-based (version 3, MD5) UUIDs built from native expressions.

A session id is the version-3 UUID of a name with no namespace: the MD5 digest of
the name's UTF-8 bytes with the version nibble set to 3 and the variant bits to
``10``. Building it from ``md5`` and string functions keeps it inside whole-stage
code generation instead of a Python or JVM user function.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hex digits and the variant-adjusted digits they map to (top two bits forced to 10).
_HEX_DIGITS = "0123456789abcdef"
_VARIANT_DIGITS = "89ab89ab89ab89ab"


def name_uuid3(name: Column) -> Column:
    """Lower-case version-3 UUID text of ``name``; null when ``name`` is null."""
    h = F.md5(name.cast("string"))
    return F.concat(
        F.substring(h, 1, 8),
        F.lit("-"),
        F.substring(h, 9, 4),
        F.lit("-3"),
        F.substring(h, 14, 3),
        F.lit("-"),
        F.translate(F.substring(h, 17, 1), _HEX_DIGITS, _VARIANT_DIGITS),
        F.substring(h, 18, 3),
        F.lit("-"),
        F.substring(h, 21, 12),
    )
