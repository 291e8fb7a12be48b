"""Column definitions for SCD2 tables."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

# Validity columns and the sentinel end date for open versions.
START = "effective_start_date"
END = "effective_end_date"
CURRENT = "is_current"
OPEN_END = date(9999, 12, 31)

# The sequence number in a change feed; a higher one supersedes a lower one.
CHANGE_ID = "change_id"


@dataclass(frozen=True)
class Dimension:
    """The key column and tracked attributes of an SCD2 table."""

    key: str
    attributes: tuple[str, ...]

    @property
    def columns(self) -> tuple[str, ...]:
        """All columns of the table, in order."""
        return (self.key, *self.attributes, START, END, CURRENT)

    def up_to(self, *required_cols: str) -> Dimension:
        """Return a copy without the attributes that follow the last of `required_cols`.

        Ties between rows are broken from left to right, so later attributes cannot affect the
        values selected for the required columns and can be pruned.
        """
        positions = [
            pos
            for pos, name in enumerate(self.attributes, start=1)
            if name in required_cols
        ]
        return Dimension(self.key, self.attributes[: max(positions, default=0)])

    @property
    def record(self) -> Column:
        """The attributes as a single struct. Struct comparison treats null fields as equal."""
        return F.struct(*self.attributes)

    @property
    def timeline(self) -> WindowSpec:
        """A per-key window ordered by start date. Rows must be unique per key and start date."""
        return Window.partitionBy(self.key).orderBy(START)
