"""Data quality rules.

A `RowRule` validates each row independently; subclass it to add a new check type. `UniqueKey` and
`ForeignKey` depend on other rows and are evaluated by `tillhouse.operators.quality`.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.numeric import nan_to_null


@dataclass(frozen=True)
class Rule(ABC):
    """A named check on a column. Failing rows are quarantined unless `quarantines` is false."""

    column: str

    kind: ClassVar[str]
    quarantines: ClassVar[bool] = True

    @property
    def name(self) -> str:
        """The check name used in reports."""
        return f"{self.kind}::{self.column}"

    @property
    def columns(self) -> tuple[str, ...]:
        """The columns that a table must have for the rule to apply."""
        return (self.column,)

    @property
    @abstractmethod
    def detail(self) -> str:
        """A human-readable description of the rule."""


class RowRule(Rule):
    """A rule evaluated on each row independently."""

    @abstractmethod
    def fails(self) -> Column:
        """Return a predicate that is true for failing rows. A null result counts as a pass."""


class NotNull(RowRule):
    """The column must not be null. Empty strings pass."""

    kind = "null_check"

    @property
    def detail(self) -> str:
        return f"{self.column} is required"

    def fails(self) -> Column:
        return F.isnull(self.column)


@dataclass(frozen=True)
class AllowedValues(RowRule):
    """The column must exactly match one of the allowed values."""

    values: tuple[str, ...]

    kind = "enum_check"

    @property
    def detail(self) -> str:
        return f"{self.column} is one of: {', '.join(self.values)}"

    def fails(self) -> Column:
        return ~F.col(self.column).isin(*self.values)


@dataclass(frozen=True)
class Range(RowRule):
    """Numbers must be between `low` and `high` inclusive; `open_low` excludes `low`. Non-numeric values pass."""

    low: float
    high: float | None = None
    open_low: bool = False

    kind = "range_check"

    @property
    def detail(self) -> str:
        upper = "" if self.high is None else f" and at most {self.high}"
        return f"{self.column} is {'above' if self.open_low else 'at least'} {self.low}{upper}"

    def fails(self) -> Column:
        number = nan_to_null(F.col(self.column).try_cast("double"))
        too_low = number <= self.low if self.open_low else number < self.low
        return too_low if self.high is None else too_low | (number > self.high)


@dataclass(frozen=True)
class DateOrder(RowRule):
    """The date must be on or after `earlier` (after it if `strict`). Failures are scored but never quarantined."""

    earlier: str
    label: str
    strict: bool = False

    kind = "date_logic"
    quarantines = False

    @property
    def name(self) -> str:
        return f"{self.kind}::{self.label}"

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.column, self.earlier)

    @property
    def detail(self) -> str:
        return f"{self.column} is {'after' if self.strict else 'on or after'} {self.earlier}"

    def fails(self) -> Column:
        later, earlier = (F.col(name).try_cast("date") for name in self.columns)
        return later <= earlier if self.strict else later < earlier


class UniqueKey(Rule):
    """The key must be unique. All rows with a duplicate key fail, and null keys are treated as equal."""

    kind = "pk_unique"

    @property
    def detail(self) -> str:
        return f"no two rows share a {self.column}"


@dataclass(frozen=True)
class ForeignKey(Rule):
    """Non-null values must exist in the column of the same name in the `parent` table."""

    parent: str
    label: str

    kind = "fk_check"

    @property
    def name(self) -> str:
        return f"{self.kind}::{self.label}"

    @property
    def detail(self) -> str:
        return f"{self.column} occurs in {self.parent}"
