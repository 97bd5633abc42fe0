"""Which columns of a measurement are fields, and which of them get aggregated.

A measurement has a time column, series-key columns (``host``) and fields whose
names and types are only known at run time, so every operator builds its
expressions from the schema it is given.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql.types import BooleanType, NumericType, StructField, StructType


@dataclass(frozen=True)
class FieldPlan:
    """How a rollup treats each column of a measurement."""

    #: Integer, decimal and floating fields: averaged, and a bin is dropped if any mean is null.
    numeric: tuple[str, ...]
    #: BOOLEAN fields averaged as 0/1 beside numeric ones; they never drop a bin.
    boolean: tuple[str, ...]
    #: Everything else other than time and keys (text tags, nested values): left out.
    dropped: tuple[str, ...]
    #: All fields (columns other than time and keys) in schema order.
    order: tuple[str, ...] = ()

    @property
    def averaged(self) -> tuple[str, ...]:
        """Aggregated columns in schema order (numeric and boolean)."""
        return tuple(n for n in self.order if n in self.numeric or n in self.boolean)

    @property
    def can_roll_up(self) -> bool:
        return bool(self.numeric)


def field_plan(
    schema: StructType, time_col: str = "time", keys: Sequence[str] = ("host",)
) -> FieldPlan:
    """Split a measurement's fields by how the rollup treats them."""
    skip = {time_col, *keys}
    fields = [f for f in schema.fields if f.name not in skip]
    numeric = tuple(f.name for f in fields if isinstance(f.dataType, NumericType))
    booleans = tuple(f.name for f in fields if isinstance(f.dataType, BooleanType)) if numeric else ()
    dropped = tuple(f.name for f in fields if f.name not in numeric and f.name not in booleans)
    return FieldPlan(numeric, booleans, dropped, tuple(f.name for f in fields))


def numeric_fields(
    schema: StructType, time_col: str = "time", keys: Sequence[str] = ("host",)
) -> list[tuple[str, str, int]]:
    """``(name, simple type, 1-based position)`` of every column a mean rollup averages."""
    plan = field_plan(schema, time_col, keys)
    chosen = set(plan.averaged)
    return [
        (f.name, f.dataType.simpleString(), i)
        for i, f in enumerate(schema.fields, start=1)
        if f.name in chosen
    ]


def helper_name(columns: Sequence[str], base: str) -> str:
    """A helper column name that collides with no existing column."""
    taken = set(columns)
    name = f"_{base}"
    while name in taken:
        name = f"_{name}"
    return name


def field(schema: StructType, name: str) -> StructField:
    return next(f for f in schema.fields if f.name == name)
