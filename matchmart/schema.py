"""Table schema definitions: columns, column constraints and keys."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Field:
    """A column with its Spark SQL type and value constraints."""

    name: str
    type: str
    required: bool = False
    max_length: int | None = None
    bounds: tuple[int, int] | None = None


@dataclass(frozen=True)
class Table:
    """A table schema. Parquet does not enforce constraints, so ``operators.checks`` validates them.

    Each stored partition holds one value of the numeric or date column ``partitioned_by`` and
    one hash bucket of the column ``bucketed_by``.
    """

    name: str
    fields: tuple[Field, ...]
    surrogate_key: str | None = None
    natural_key: tuple[str, ...] = ()
    partitioned_by: str | None = None
    bucketed_by: str | None = None

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def types(self) -> dict[str, str]:
        return {field.name: field.type for field in self.fields}

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    def with_fields(self, *fields: Field) -> Table:
        """Return a copy with ``fields`` added, replacing any existing fields of the same name."""
        merged = {field.name: field for field in (*self.fields, *fields)}
        return replace(self, fields=tuple(merged.values()))

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast the declared columns, filling missing optional columns with null."""
        input_cols = set(df.columns)
        missing_cols = [
            f.name for f in self.fields if f.required and f.name not in input_cols
        ]
        if missing_cols:
            raise ValueError(
                f"rows for {self.name} lack the required columns {missing_cols}"
            )
        return df.selectExpr(
            *(
                f"CAST({f.name if f.name in input_cols else 'NULL'} AS {f.type}) AS {f.name}"
                for f in self.fields
            )
        )
