"""Event attribute text to a key/value map.

The app sends attributes as JSON-like object text, usually with single quotes.
Two readings exist:

* *swapped* (compat mode): every single quote becomes a double quote,
  then the text is read as JSON. Values holding an apostrophe or a double quote
  break, and the whole map becomes null.
* *direct* (strict mode): the text is read as JSON whose keys and
  strings may use either quote style, so such values survive.

Numbers become their decimal text, JSON null a null value, nested values their
JSON text; text that is not one valid JSON object gives a null map and ``{}`` an
empty one. Both run as Spark's native JSON reader, inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickcredit.schemas import ATTRIBUTE_MAP

_JSON_OPTIONS = {"allowSingleQuotes": "true", "allowNonNumericNumbers": "false", "mode": "PERMISSIVE"}


def _one_object(text: Column) -> Column:
    """The map of a text that is one JSON object and nothing else.

    The reader stops at the end of the first value, so what follows would go
    unseen. Hence the text is read as the first of two items of an array: only
    one whole object leaves the second one in its place. That one holds the
    text's hash, which no text can foresee. Where the text's only closing brace is
    its end, nothing can follow the object, and a plain read will do."""
    mark = F.xxhash64(text).cast("string")
    items = F.from_json(
        F.concat(F.lit("["), text, F.lit(',{"end":"'), mark, F.lit('"}]')), T.ArrayType(ATTRIBUTE_MAP), _JSON_OPTIONS
    )
    whole = (F.size(items) == 2) & (F.get(items, F.lit(1)).getItem("end") == mark)
    ends_once = F.locate("}", text) == F.length(text)
    return F.when(ends_once, F.from_json(text, ATTRIBUTE_MAP, _JSON_OPTIONS)).when(whole, F.get(items, F.lit(0)))


def swap_quotes(text: Column) -> Column:
    """Every single quote replaced by a double quote."""
    return F.translate(text, "'", '"')


def parse_attributes_swapped(text: Column) -> Column:
    """Attribute map in compat mode: quote swap, then JSON."""
    return _one_object(swap_quotes(text))


def parse_attributes_direct(text: Column) -> Column:
    """Attribute map read directly, accepting single- and double-quoted strings."""
    return _one_object(text)


def attribute(attributes: Column, key: str) -> Column:
    """The value of ``key``; null when the map or the key is missing."""
    return attributes.getItem(key)
