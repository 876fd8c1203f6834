"""Pass a caller's columns through an operator without column name collisions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col


class PassthroughColumns:
    """Give the ``keep`` columns temporary numbered aliases to avoid name collisions.

    ``made`` lists the operator's output columns, which replace ``keep`` columns of the same name.
    """

    def __init__(self, keep: Sequence[str], made: Sequence[str]):
        self._made = made
        self._names = [name for name in dict.fromkeys(keep) if name.lower() not in made]
        self.aliases = [f"_kept_{i}" for i in range(len(self._names))]

    def columns(self) -> list[Column]:
        """Return the passthrough columns under their temporary aliases."""
        quoted_names = ("`" + name.replace("`", "``") + "`" for name in self._names)
        return [
            col(name).alias(alias) for name, alias in zip(quoted_names, self.aliases)
        ]

    def result(self, df: DataFrame) -> DataFrame:
        """Select the passthrough columns under their original names, then the output columns."""
        return df.select(*self.aliases, *self._made).toDF(*self._names, *self._made)
