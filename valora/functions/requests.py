"""Column builders for JSON valuation requests.

Payloads are parsed once into Spark's variant type.  A duplicate key, a JSON
syntax error or a null payload gives a null variant, so one null check finds
every malformed request.  Key presence and JSON types are read from the
variant, so a key holding ``null`` still counts as present and a number sent
as a string is told apart from a number.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"

# Follows every payload while it is parsed.  Drawn anew by each process, so no sender can know it.
_END = secrets.token_hex(16)


def parse(payload: Column) -> Column:
    """The payload as a variant; null unless it is one JSON value and nothing after it.

    The parser stops at the end of the first value.  So the payload is parsed as
    the first element of an array whose second one must be a secret mark.
    """
    both = F.try_parse_json(F.concat(F.lit("["), payload, F.lit(f',"{_END}"]')))
    return F.when(F.try_variant_get(both, "$[1]", "string") == _END, F.try_variant_get(both, "$[0]", "variant"))


def is_object(v: Column) -> Column:
    return F.coalesce(v.isNotNull() & F.schema_of_variant(v).startswith("OBJECT<"), F.lit(False))


def field(v: Column, key: str) -> Column:
    """The raw value under ``key`` as a variant; SQL null when the key is absent."""
    return F.try_variant_get(v, f"$.{key}", "variant")


def has_key(v: Column, key: str) -> Column:
    return field(v, key).isNotNull()


def is_number(v: Column, key: str) -> Column:
    """True when ``key`` holds a JSON number."""
    return F.coalesce(F.schema_of_variant(field(v, key)).rlike(_NUMBER_TYPES), F.lit(False))


def number(v: Column, key: str) -> Column:
    """The JSON number under ``key`` as a double; null for anything that is not a number."""
    return F.when(is_number(v, key), F.try_variant_get(v, f"$.{key}", "double"))
