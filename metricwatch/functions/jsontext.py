"""Reading JSON text with column expressions that respect the type of each value."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Type names that Spark gives to JSON numbers.
_WHOLE = "^(TINYINT|SMALLINT|INT|BIGINT)$"
_NUMBER = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(.*\))$"


def is_single_json_object(text: Column) -> Column:
    """True when ``text`` holds exactly one JSON object and nothing else but white space.

    Spark's JSON readers stop after the first value, so trailing content is
    detected by reading the text as the only element of a JSON array: a second
    value or stray characters make the array invalid or longer than one.
    """
    as_array = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>")
    one_value = F.coalesce(F.size(as_array) == 1, F.lit(False))
    return one_value & F.json_object_keys(text).isNotNull()


def json_members(text: Column, names: Iterable[str]) -> Column:
    """Struct of the named members of a JSON object, each with its own type.

    Of a repeated key the last value counts.
    """
    return F.from_json(text, ", ".join(f"`{n}` variant" for n in names))


def json_type(member: Column) -> Column:
    """Type name of a member: ``STRING``, ``BIGINT``, ``VOID`` for a JSON null, ...; null if it is absent."""
    return F.schema_of_variant(member)


def typed_member(member: Column, type_name: str) -> Column:
    """The member as ``string``, ``bigint`` or ``double``; null if it is of another JSON type."""
    wanted = {"string": "^STRING$", "bigint": _WHOLE, "double": _NUMBER}[type_name]
    return F.when(json_type(member).rlike(wanted), F.try_variant_get(member, "$", type_name))
