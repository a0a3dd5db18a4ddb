"""Parameters of the two jobs.

The values mirror the production configuration of the report: the region left out of the
occupancy measures, whether joint-venture locations count towards sales, the trailing sales
window and its time zone, the churn target placeholder, the subtotal label and the padding
rows a dashboard needs for a region that opened late.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date, datetime

# Reporting clock of the bundled configuration (UTC). Jobs take their own as_of/run_at.
DEFAULT_AS_OF = datetime(2019, 7, 1, 2, 0, 0)
# Wall-clock run time of the override sync (zone-less, as the scheduler stamps it).
DEFAULT_RUN_AT = datetime(2019, 7, 1, 3, 0, 0)


@dataclass(frozen=True)
class ReportConfig:
    """Everything the growth report needs besides its input tables."""

    as_of: datetime = DEFAULT_AS_OF
    # Regions dropped from occupancy, churn and retention measures.
    exclude: tuple[str, ...] = ("India",)
    # Whether joint-venture locations count towards desk sales.
    include_jv: bool = False
    # Trailing window of the company-wide sales row: months and the zone of its clock.
    sales_months: int = 12
    sales_tz: str = "America/New_York"
    # Placeholder churn target shown on every churn row.
    churn_target: int = 1000
    # Region label of the company-wide subtotal row.
    total_label: str = "(All)"
    # Dashboard padding: a region not yet open, and the months to show it as empty.
    pad_region: str = "Japan"
    pad_months: tuple[date, ...] = field(
        default=(date(2017, 10, 1), date(2017, 11, 1), date(2017, 12, 1), date(2018, 1, 1))
    )


@dataclass(frozen=True)
class SyncConfig:
    """Everything the override sync needs besides its input tables."""

    run_at: datetime = DEFAULT_RUN_AT
    alert_subject: str = "[Data Alert]: Possible False Positive for Organization Override"
