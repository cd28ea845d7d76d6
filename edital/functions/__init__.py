"""Column-level helpers shared by the jobs."""

from edital.functions.codes import decode, region_of, value_band
from edital.functions.dates import hours_between, parse_export_timestamp, parse_iso_timestamp
from edital.functions.numbers import mean_money, parse_amount, parse_integral, ratio, round_half_up, share, sum_money
from edital.functions.text import fold, name_key, nfd, strip_payload, terms, trim_staging

__all__ = [
    "decode",
    "fold",
    "hours_between",
    "mean_money",
    "name_key",
    "nfd",
    "parse_amount",
    "parse_export_timestamp",
    "parse_integral",
    "parse_iso_timestamp",
    "ratio",
    "region_of",
    "round_half_up",
    "share",
    "strip_payload",
    "sum_money",
    "terms",
    "trim_staging",
    "value_band",
]
