"""Aggregate an impression's eight competitor slots into summary features.

Each slot has a rate (-1: competitor is cheaper, 1: more expensive), an availability flag (1: competitor has no
room, -1: only the competitor has one) and an absolute price gap in percent. Each can be missing independently.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lodgerank.schema import COMPETITOR_SLOTS

SLOT_PREFIXES = tuple(f"comp{slot}_" for slot in COMPETITOR_SLOTS)

# Price gaps above this percentage are assumed to come from mismatched currencies or stay lengths.
MAX_VALID_PRICE_GAP = 99

_REPORTED_CONDITION = "{rate} IS NOT NULL AND {inv} IS NOT NULL"
_BETTER_OFFER_CONDITION = "{rate} = -1 AND {inv} <= 0"
_WORSE_OFFER_CONDITION = "{rate} = 1 AND {inv} >= 0"


def competitor_summary() -> dict[str, Column]:
    """Return model features: the reported slot count, better minus worse offers, and the sum of the rates."""
    return {
        "comp_known_cnt": _count_slots(_REPORTED_CONDITION),
        "comp_better_worse": _count_slots(_BETTER_OFFER_CONDITION)
        - _count_slots(_WORSE_OFFER_CONDITION),
        "comp_rate_sum": _rate_sum(),
    }


def competitor_offers(max_gap: float = MAX_VALID_PRICE_GAP) -> dict[str, Column]:
    """Return offer counts and the best competitor discount, treating slots with a gap above ``max_gap`` as unknown.

    A slot's discount is null if its rate or gap is missing, the signed gap if the gap is valid and the competitor is
    known to have a room, and 0 otherwise. The best discount is negative if every competitor is more expensive.
    """
    is_valid_gap = f"coalesce(nanvl({{gap}}, 0D), 0D) <= {max_gap}D"
    discount = f"if({{inv}} <= 0 AND {{gap}} <= {max_gap}D, -1D, 0D) * {{rate}} * nanvl({{gap}}, NULL)"
    return {
        "comp_known_cnt": _count_slots(f"{_REPORTED_CONDITION} AND {is_valid_gap}"),
        "comp_better_cnt": _count_slots(
            f"{_BETTER_OFFER_CONDITION} AND {is_valid_gap}"
        ),
        "comp_rate_sum": _rate_sum(),
        # Adding 0 normalises -0.0 to 0.0.
        "comp_best_discount": F.expr(
            f"greatest({', '.join(_format_slot_expressions(discount))}) + 0D"
        ),
    }


def _format_slot_expressions(template: str) -> list[str]:
    return [
        template.format(
            rate=f"{slot}rate", inv=f"{slot}inv", gap=f"{slot}rate_percent_diff"
        )
        for slot in SLOT_PREFIXES
    ]


def _count_slots(condition: str) -> Column:
    return F.expr(" + ".join(_format_slot_expressions(f"if({condition}, 1, 0)")))


def _rate_sum() -> Column:
    return F.expr(" + ".join(_format_slot_expressions("coalesce({rate}, 0)")))
