"""JSON payloads as VARIANT values, so that a text is parsed once however many of its parts are read."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rigledger.functions import strict_double


def parsed(text: Column | str) -> Column:
    """A payload as a VARIANT list of the JSON values in it; NULL for a text that is not JSON.

    The brackets around the text make the parser read all of it: a second value or other
    text after the first is then seen.  An object that names a key twice is not valid.
    """
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))


def part(document: Column | str, path: str, kind: str) -> Column:
    """What `path` leads to in the only value of a parsed payload, as `kind`; NULL if it isn't there or not of that kind."""
    return F.when(F.try_variant_get(document, "$[1]", "variant").isNull(), F.try_variant_get(document, f"$[0]{path}", kind))


def is_object(document: Column | str) -> Column:
    """Whether a parsed payload is one JSON object and nothing else."""
    return part(document, "", "map<string,variant>").isNotNull()


def number(item: Column | str, path: str = "$") -> Column:
    """A number, or a text that holds a complete one, as DOUBLE; anything else gives NULL."""
    return strict_double(F.try_variant_get(item, path, "string"))


def whole_number(item: Column | str, path: str = "$") -> Column:
    """As :func:`number`, as BIGINT; NULL beyond its range."""
    return number(item, path).try_cast("bigint")
