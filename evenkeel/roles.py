"""Column role metadata: keys, target and feature types."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType, StructType

from evenkeel.functions.columns import column


@dataclass(frozen=True)
class ColumnRoles:
    """The key, target and feature (numeric, ordinal and nominal) columns of a table.

    The first of ``keys`` is the primary key; the others, such as a site ID, are passed through. Keys
    and the target are never used as features. ``ordinal`` maps each column to its levels in ascending order.
    """

    keys: tuple[str, ...]
    target: str | None = None
    numeric: tuple[str, ...] = ()
    ordinal: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    nominal: tuple[str, ...] = ()

    @classmethod
    def infer(
        cls,
        schema: StructType,
        keys: Sequence[str],
        target: str | None = None,
        ordinal: Mapping[str, Sequence[str]] | None = None,
    ) -> "ColumnRoles":
        """Infer roles from a schema. Undeclared columns are numeric if their type is numeric, otherwise nominal.

        Declared columns missing from the schema are ignored, so the same declaration works for both
        labelled and unlabelled tables.
        """
        ordinal_levels = {
            name: tuple(levels)
            for name, levels in (ordinal or {}).items()
            if name in schema.names
        }
        undeclared_fields = [
            f for f in schema if f.name not in {*keys, target, *ordinal_levels}
        ]
        return cls(
            keys=tuple(name for name in keys if name in schema.names),
            target=target if target in schema.names else None,
            numeric=tuple(
                f.name for f in undeclared_fields if isinstance(f.dataType, NumericType)
            ),
            ordinal=ordinal_levels,
            nominal=tuple(
                f.name
                for f in undeclared_fields
                if not isinstance(f.dataType, NumericType)
            ),
        )

    @property
    def key(self) -> str:
        return self.keys[0]

    @property
    def text(self) -> tuple[str, ...]:
        return (*self.ordinal, *self.nominal)

    @property
    def features(self) -> tuple[str, ...]:
        return (*self.numeric, *self.text)

    def by_column(self) -> dict[str, str]:
        """Map each column to 'key', 'target', 'numeric', 'ordinal' or 'nominal'."""
        columns_by_role = {
            "key": self.keys,
            "target": [self.target] if self.target else [],
            "numeric": self.numeric,
            "ordinal": self.ordinal,
            "nominal": self.nominal,
        }
        return {name: role for role, names in columns_by_role.items() for name in names}

    def select(self, df: DataFrame, *roles: str) -> DataFrame:
        """Select the columns of ``df`` that have one of the given roles, preserving column order."""
        role_by_column = self.by_column()
        return df.select(
            *[column(name) for name in df.columns if role_by_column.get(name) in roles]
        )

    def require_target(self, df: DataFrame) -> str:
        """Return the target column name, or raise ``ValueError`` if ``df`` is unlabelled."""
        if self.target is None or self.target not in df.columns:
            raise ValueError("This step needs a table with a target column.")
        return self.target
