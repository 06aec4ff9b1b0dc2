"""JSON expressions: object checks and schema-bound parsing without a Python parser."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

# Follows the text inside an array; a text that is one object makes it the array's second element.
_END = "_end_of_text"
_PARSE_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_record(trimmed: Column, schema: StructType) -> Column:
    """Parse text that is exactly one JSON object into a struct of ``schema``, else null.

    Spark's parser ignores what follows a complete value. So the text is read as the first element
    of an array that a marker closes: a second object, or other text after the first, moves the
    marker or breaks the array. Declare fields as STRING to accept both quoted and bare scalars: a
    JSON number then arrives as its digits, and a nested value as its JSON text.
    """
    element = StructType([*schema.fields, StructField(_END, StringType())])
    parsed = F.from_json(F.concat(F.lit("["), trimmed, F.lit(f',{{"{_END}":"1"}}]')), ArrayType(element), _PARSE_OPTIONS)
    # a lambda's argument is computed once, however often its fields are used
    single = F.filter(F.array(parsed), lambda x: (F.size(x) == 2) & F.get(x, F.lit(0)).isNotNull() & F.get(x, F.lit(0))[_END].isNull() & (F.get(x, F.lit(1))[_END] == "1"))
    return F.when(trimmed.startswith("{"), F.get(F.get(single, F.lit(0)), F.lit(0)))


def corrupt_or_not_object(trimmed: Column, parsed: Column) -> Column:
    """True unless the trimmed text is exactly one JSON object."""
    return parsed.isNull()


def parse_once(trimmed: Column, parsed: Column, trimmed_name: str, parsed_name: str) -> Column:
    """A generator yielding ``(trimmed, parsed)`` once per row, for ``select``.

    Catalyst pushes filters on a projected ``from_json`` result down by inlining the
    expression, so every predicate on a field would parse the text again. Columns that
    come out of a generator cannot be inlined into predicates below it, so the text is
    parsed exactly once however many fields later filters test.
    """
    return F.inline(F.array(F.struct(trimmed.alias(trimmed_name), parsed.alias(parsed_name))))
