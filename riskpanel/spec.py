"""Column roles of the statement panel.

The raw statement table has one key, one statement date, a fixed list of
coded categoricals, three load-metadata columns and a large set of numeric
measures.  Everything that is not key, date, categorical or metadata is a
measure, so a :class:`PanelSpec` is derived from a schema, never typed out.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import NumericType, StructType

KEY = "customer_ID"
DATE = "S_2"
STATEMENT_ID = "statement_id"
METADATA = ("statement_id", "loaded_at", "src_file")

# The eleven categorical statement columns; D_63 and D_64 arrive as text codes.
CATEGORICAL = ("B_30", "B_38", "D_114", "D_116", "D_117", "D_120", "D_126", "D_63", "D_64", "D_66", "D_68")
TEXT_CATEGORICAL = ("D_63", "D_64")

# Fixed code maps for the two text categoricals (text value -> integer code).
D_63_CODES = {"CR": 0, "XZ": 1, "XM": 2, "CO": 3, "CL": 4, "XL": 5}
D_64_CODES = {"O": 0, "-1": 1, "R": 2, "U": 3}
D_64_NULL_CODE = -1

# Feature family by the first letter of a measure name.
FAMILY_BY_PREFIX = {"D": "delinquency", "S": "spend", "P": "payment", "B": "balance", "R": "risk"}

# Families whose missing values mean "no activity" and are zero-filled before
# the hand-built feature sets are aggregated.
ZERO_FILL_PREFIXES = ("S_", "P_")

# Sentinel used for missing model inputs and for abstained pseudo-labels.
MISSING_SENTINEL = -127


def family_of(column: str) -> str:
    if column == KEY:
        return "key"
    if column == DATE:
        return "date"
    if column in METADATA:
        return "metadata"
    return FAMILY_BY_PREFIX.get(column[:1], "other")


def role_of(column: str) -> str:
    if column == KEY:
        return "key"
    if column == DATE:
        return "date"
    if column in METADATA:
        return "metadata"
    if column in CATEGORICAL:
        return "categorical"
    return "numeric"


@dataclass(frozen=True)
class PanelSpec:
    """Roles of the columns of an entity/time panel.

    ``features`` keeps the schema order of every non-key, non-date,
    non-metadata column; ``measures`` are the numeric ones that are not
    categorical; ``coded`` are the categoricals that are already numeric.
    """

    key: str = KEY
    time: str = DATE
    tiebreak: str = STATEMENT_ID
    features: tuple[str, ...] = field(default_factory=tuple)
    categorical: tuple[str, ...] = CATEGORICAL

    @property
    def measures(self) -> tuple[str, ...]:
        return tuple(c for c in self.features if c not in self.categorical)

    @property
    def coded(self) -> tuple[str, ...]:
        return tuple(c for c in self.categorical if c not in TEXT_CATEGORICAL and c in self.features)

    @property
    def numeric(self) -> tuple[str, ...]:
        """Measures plus numeric coded categoricals (the columns tested for NaN)."""
        return tuple(c for c in self.features if c not in TEXT_CATEGORICAL)

    @property
    def zero_filled(self) -> tuple[str, ...]:
        return tuple(c for c in self.measures if c.startswith(ZERO_FILL_PREFIXES))

    @classmethod
    def from_schema(cls, schema: StructType) -> "PanelSpec":
        skip = {KEY, DATE, *METADATA}
        feats = []
        for f in schema.fields:
            if f.name in skip:
                continue
            if f.name in CATEGORICAL or isinstance(f.dataType, NumericType):
                feats.append(f.name)
        return cls(features=tuple(feats))
