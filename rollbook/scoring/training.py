"""Training sets defined as filters on one table, so they can be aggregated in a single pass."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SET_COLUMN = "_set"


@dataclass(frozen=True)
class TrainingSets:
    """Subsets of a table, where set ``i`` is the rows matching ``choices[i]``. Sets may overlap."""

    table: DataFrame
    choices: Sequence[Column]

    @classmethod
    def whole(cls, df: DataFrame) -> TrainingSets:
        """Create a single training set containing all rows."""
        return cls(df, [F.lit(True)])

    @property
    def numbers(self) -> range:
        """The indexes of the training sets."""
        return range(len(self.choices))

    @property
    def stacked(self) -> DataFrame:
        """Each row repeated once per set it belongs to, with the set index in ``SET_COLUMN``."""
        set_indexes = F.array(
            *(
                F.when(predicate, set_index)
                for set_index, predicate in enumerate(self.choices)
            )
        )
        return self.table.withColumn(SET_COLUMN, F.explode(set_indexes)).filter(
            F.isnotnull(SET_COLUMN)
        )

    def rows(self, set_index: int) -> DataFrame:
        """Return the rows of one training set."""
        return self.table.filter(self.choices[set_index])
