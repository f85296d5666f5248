"""Settings that control how events are aggregated."""

from __future__ import annotations

from dataclasses import dataclass
from zoneinfo import available_timezones

# The steps of the shop's conversion funnel, in order.
FUNNEL_STEPS = ("/home", "/products", "/cart", "/checkout")


@dataclass(frozen=True)
class Settings:
    """Metric settings for a site. An output folder is pinned to the settings of its first run.

    Attributes:
        zone: The time zone that defines day and hour boundaries. The system and Spark session
            time zones are ignored.
        funnel_steps: The strings that URLs are matched against, one per funnel step, in order.
        retention_days: The length of the retention window, in days after the base day.
        view_types: The event types that count as page views; None counts every event.
    """

    zone: str = "UTC"
    funnel_steps: tuple[str, ...] = FUNNEL_STEPS
    retention_days: int = 7
    view_types: tuple[str, ...] | None = None

    def __post_init__(self) -> None:
        if self.zone != "UTC" and self.zone not in available_timezones():
            raise ValueError(f"unknown time zone {self.zone!r}")
        if not self.funnel_steps:
            raise ValueError("a funnel needs at least one step")
        if self.retention_days < 0:
            raise ValueError("retention_days must not be negative")


DEFAULTS = Settings()
