"""The declared schema of a feed, which drives conformance, masking, validation and publishing."""

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tillhouse.functions.masking import standard_masks
from tillhouse.schema.rules import ForeignKey, NotNull, Rule, UniqueKey

COLUMN_TYPES = {
    "string": StringType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
    "date": DateType(),
}


@dataclass(frozen=True)
class ColumnSpec:
    """A column definition. `pii` is the column's PII type, if any."""

    name: str
    dtype: str
    description: str = ""
    required: bool = True
    pii: str | None = None

    def __post_init__(self) -> None:
        if self.dtype not in COLUMN_TYPES:
            raise ValueError(
                f"{self.name}: type {self.dtype!r} is not one of {list(COLUMN_TYPES)}"
            )
        if self.pii is not None and self.pii not in standard_masks():
            raise ValueError(
                f"{self.name}: there is no mask for personal data of kind {self.pii!r}"
            )
        if self.pii is not None and self.dtype != "string":
            raise ValueError(f"{self.name}: only string columns can be masked")


@dataclass(frozen=True)
class TableSchema:
    """A feed's source file, primary key, ordered columns, and rules beyond the not-null and uniqueness checks."""

    name: str
    source_file: str
    key: str
    columns: tuple[ColumnSpec, ...]
    rules: tuple[Rule, ...] = ()
    description: str = ""

    def __post_init__(self) -> None:
        if len(set(self.column_names)) != len(self.columns):
            raise ValueError(f"{self.name}: a column is declared twice")
        if self.key not in self.column_names:
            raise ValueError(
                f"{self.name}: the key {self.key!r} is not a declared column"
            )

    @property
    def column_names(self) -> list[str]:
        """All column names, in declared order."""
        return [column.name for column in self.columns]

    @property
    def required_columns(self) -> list[str]:
        """The names of the columns that must not be null."""
        return [column.name for column in self.columns if column.required]

    @property
    def pii_policy(self) -> dict[str, str]:
        """A mapping from each PII column's name to its PII type."""
        return {column.name: column.pii for column in self.columns if column.pii}

    @property
    def checks(self) -> list[Rule]:
        """All checks in report order: not-null, key uniqueness, then the other applicable rules."""
        applicable_rules = [
            rule for rule in self.rules if set(rule.columns) <= set(self.column_names)
        ]
        return [
            *map(NotNull, self.required_columns),
            UniqueKey(self.key),
            *applicable_rules,
        ]

    @property
    def foreign_keys(self) -> list[ForeignKey]:
        """The table's foreign key rules."""
        return [rule for rule in self.rules if isinstance(rule, ForeignKey)]

    @property
    def ddl(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(f"`{column.name}` {column.dtype}" for column in self.columns)

    @property
    def struct(self) -> StructType:
        """The Spark schema for reading. Every field is nullable, since stored rows may violate the rules."""
        return StructType(
            [
                StructField(column.name, COLUMN_TYPES[column.dtype])
                for column in self.columns
            ]
        )

    @property
    def catalog_struct(self) -> StructType:
        """The Spark schema for publishing, with column comments and NOT NULL on required columns."""
        return StructType(
            [
                StructField(
                    c.name,
                    COLUMN_TYPES[c.dtype],
                    not c.required,
                    {"comment": c.description},
                )
                for c in self.columns
            ]
        )
