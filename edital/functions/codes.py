"""Decoding of procurement codes: spheres, branches, value bands, regions.

The label tables are data passed to small helpers, so other code lists can
reuse the same helpers.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "Não informado"

# Government sphere codes of the contracting agency.
SPHERES = {"E": "Estadual", "F": "Federal", "M": "Municipal"}

# Branch-of-power codes of the contracting agency.
BRANCHES = {"E": "Executivo", "L": "Legislativo", "J": "Judiciário"}

# Labels the staging step may emit for sphere and branch.
SPHERE_LABELS = ["Federal", "Estadual", "Municipal", UNKNOWN]
BRANCH_LABELS = ["Executivo", "Legislativo", "Judiciário", UNKNOWN]

# Value bands of the estimated amount: a zero amount is "not informed";
# otherwise the first band whose upper edge exceeds the amount.
ZERO_BAND = UNKNOWN
BAND_EDGES = [10000, 50000, 100000, 500000, 1000000]
BAND_LABELS = [
    "Até R$ 10k",
    "R$ 10k – R$ 50k",
    "R$ 50k – R$ 100k",
    "R$ 100k – R$ 500k",
    "R$ 500k – R$ 1M",
    "Acima de R$ 1M",
]

# Brazilian regions and their state codes.
REGIONS = {
    "Norte": ["AC", "AM", "AP", "PA", "RO", "RR", "TO"],
    "Nordeste": ["AL", "BA", "CE", "MA", "PB", "PE", "PI", "RN", "SE"],
    "Centro-Oeste": ["DF", "GO", "MS", "MT"],
    "Sudeste": ["ES", "MG", "RJ", "SP"],
    "Sul": ["PR", "RS", "SC"],
}

STATE_CODES = sorted(code for codes in REGIONS.values() for code in codes)

# Amount from which a notice counts as high value (inclusive).
HIGH_VALUE = 100000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode(c: Column | str, mapping: Mapping[str, str], default: str = UNKNOWN) -> Column:
    """Exact-match code lookup; any other value, including NULL, gives ``default``."""
    c = _col(c)
    out = None
    for code, label in mapping.items():
        out = F.when(c == code, F.lit(label)) if out is None else out.when(c == code, F.lit(label))
    return out.otherwise(F.lit(default))


def value_band(
    amount: Column | str,
    edges: Sequence[float] = BAND_EDGES,
    labels: Sequence[str] = BAND_LABELS,
    zero_label: str = ZERO_BAND,
) -> Column:
    """Band label of an amount; the first matching test wins."""
    amount = _col(amount)
    out = F.when(amount == 0, F.lit(zero_label))
    for edge, label in zip(edges, labels):
        out = out.when(amount < edge, F.lit(label))
    return out.otherwise(F.lit(labels[len(edges)]))


def region_of(state: Column | str, regions: Mapping[str, Sequence[str]] = REGIONS, default: str = UNKNOWN) -> Column:
    """Region of a state code; unknown codes and NULL give ``default``."""
    state = _col(state)
    out = None
    for region, codes in regions.items():
        test = state.isin(list(codes))
        out = F.when(test, F.lit(region)) if out is None else out.when(test, F.lit(region))
    return out.otherwise(F.lit(default))
