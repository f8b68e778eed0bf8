"""JSON column helpers: strict parsing of untrusted text, and nested literals."""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json_object(text: Column | str) -> Column:
    """Check whether the text is exactly one valid JSON object. Never returns null.

    ``from_json`` stops after the first value, so it accepts an object with trailing text. Wrapping the
    input in an envelope turns trailing content into a syntax error.
    """
    envelope = F.concat(F.lit('{"values":['), text, F.lit('],"closed":true}'))
    parsed = F.from_json(
        envelope, "values array<struct<>>, closed boolean", _STRICT_JSON_OPTIONS
    )
    return F.to_json(parsed).eqNullSafe('{"values":[{}],"closed":true}')


def parse_json_object(text: Column | str, schema: str) -> Column:
    """Parse a JSON object, returning null for any other input. Fields that do not match ``schema`` are null."""
    return F.when(is_json_object(text), F.from_json(text, schema, _STRICT_JSON_OPTIONS))


def typed_literal(value: list | dict, schema: str) -> Column:
    """Build a literal of the given type from a nested Python value. Catalyst constant-folds it before execution."""
    return F.from_json(F.lit(json.dumps(value)), schema)
