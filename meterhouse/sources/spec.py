"""Table specifications: required columns and row-level constraints."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StringType, StructField, StructType, VarcharType

from meterhouse.errors import SchemaDriftError


@dataclass(frozen=True)
class TableSpec:
    """A table's name, column types and constraints. The first column is the primary key.

    ``VarcharType`` columns are stored as strings, and their length limit is enforced on load.
    ``also_unique`` lists additional unique columns, ``accepted`` maps columns to allowed values,
    and ``foreign_keys`` maps each foreign key to the table whose same-named column it references.
    """

    name: str
    types: Mapping[str, DataType]
    also_unique: Sequence[str] = ()
    accepted: Mapping[str, Sequence] = field(default_factory=dict)
    foreign_keys: Mapping[str, str] = field(default_factory=dict)
    partition_by: str | None = None

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def schema(self) -> StructType:
        return StructType(
            [
                StructField(
                    name, StringType() if isinstance(dtype, VarcharType) else dtype
                )
                for name, dtype in self.types.items()
            ]
        )

    def drift(self, schema: StructType) -> list[str]:
        """Describe each missing, extra or mistyped column, ignoring order and nullability."""
        expected = {
            column.name: column.dataType.simpleString() for column in self.schema
        }
        actual = {column.name: column.dataType.simpleString() for column in schema}
        errors = [f"{name} is missing" for name in expected if name not in actual]
        for name, dtype in actual.items():
            if name not in expected:
                errors.append(f"{name} is not declared")
            elif dtype != expected[name]:
                errors.append(f"{name} is {dtype}, not {expected[name]}")
        return errors

    def enforce(self, df: DataFrame) -> DataFrame:
        """Select the columns in declared order, raising ``SchemaDriftError`` on schema drift."""
        if errors := self.drift(df.schema):
            raise SchemaDriftError(f"{self.name}: {'; '.join(errors)}")
        return df.select(*self.columns)
