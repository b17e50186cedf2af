"""Default business parameters: periods, margin floor, risk tiers, scenario rates.

Every operator takes these as arguments; the values here are the defaults.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class Period:
    """An inclusive range of week numbers."""

    first: int
    last: int

    @property
    def weeks(self) -> int:
        """Nominal length of the period in weeks."""
        return self.last - self.first + 1

    @property
    def label(self) -> str:
        return f"Weeks {self.first}-{self.last}"


# Bridge periods: before and after the week-7 commodity cost rise.
PERIOD_A = Period(1, 6)
PERIOD_B = Period(7, 16)
# Recent window used by override recommendations, scenarios and baskets.
RECENT = Period(13, 16)

GP_FLOOR = 0.18

# Risk tiers of a recommended price increase, first match wins:
# (upper bound of the increase, volume_risk, confidence, est_volume_loss_pct).
RISK_TIERS = (
    (0.02, "Low", "High", 0.01),
    (0.05, "Medium", "Medium", 0.04),
    (0.10, "Medium-High", "Medium", 0.08),
    (None, "High", "Low", 0.15),
)
STRUCTURAL_INCREASE = 0.08

# Reason codes of an override recommendation.
REASON_COMMODITY = "Commodity cost pass-through required"
REASON_STRUCTURAL = "Significant margin erosion — structural reprice needed"
REASON_STANDARD = "Below-target margin — standard override recommended"

# Scenario B's per-segment (price change, volume change).
SEGMENT_RATES = (
    ("Healthcare", 0.035, -0.02),
    ("Senior Living", 0.030, -0.03),
    ("Restaurant/FSR", 0.020, -0.05),
    ("K-12 Education", 0.015, -0.08),
    ("Corrections/Government", 0.010, -0.10),
)

# Words whose presence in an upper-cased description marks a commodity item.
COMMODITY_KEYWORDS = (
    "BEEF", "CHICKEN", "PORK", "TURKEY", "CHEESE", "BUTTER", "EGGS",
    "OIL", "FLOUR", "SUGAR", "RICE", "MILK", "POTATO",
)

# Seasonal volume factors: (categories, first week, last week, factor).
SEASONS = (
    (("Soup", "Breakfast"), 12, None, 1.15),
    (("Beverages", "Frozen Desserts"), None, 4, 1.10),
)

# Commodity cost factor by week: 1 through week 6, then these, 1.04 after week 8.
COST_SHOCK = ((7, 1.035), (8, 1.042))
COST_SHOCK_FIRST_WEEK = 7
COST_SHOCK_LATER = 1.04

# Margin cushion above a segment's target when building list prices.
LIST_CUSHION = 0.05

# Monday of week 1.
FIRST_WEEK_START = dt.date(2026, 3, 2)
WEEKS_IN_YEAR = 52
