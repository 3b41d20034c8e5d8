"""Default business rules and resource names used by the jobs."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

# The monitored user segment and the thresholds above which its users are reported.
SEGMENT = "female"
HEAVY_MINUTES = 120
ALERT_FRACTION = 0.9

# Names that external producers, consumers and SQL users depend on.
ACTIVITY_TOPIC = "topic"
ACTIVITY_TOPICS = "topic,topic_mobile"
ALERT_TOPIC = "default"
USER_TOPIC = "topic_by_user"
USER_PARTITIONS = 12
CONSUMER_GROUP = "consumergroup"
ACTIVITY_VIEW = "FemaleInfoTable"

# A single stay longer than a day indicates a device fault rather than real activity.
MAX_STAY_MINUTES = 1440


@dataclass(frozen=True)
class SlidingWindow:
    """Windows of ``length`` seconds that start at every multiple of ``slide`` epoch seconds."""

    length: int = 30
    slide: int = 10

    def __post_init__(self) -> None:
        if self.slide <= 0 or self.length <= 0:
            raise ValueError(f"window length and slide must be positive, got {self}")
        if self.length % self.slide:
            raise ValueError(
                f"window length must be a multiple of the slide, got {self}"
            )

    @property
    def panes(self) -> int:
        """The number of slide intervals per window."""
        return self.length // self.slide


@dataclass(frozen=True)
class AlertRule:
    """Alert on a user in ``segment`` who was online for more than ``fraction`` of a window."""

    window: SlidingWindow = SlidingWindow()
    fraction: float = ALERT_FRACTION
    segment: str = SEGMENT

    @property
    def limit(self) -> int:
        """The highest total that does not trigger an alert, computed without floating-point error."""
        return math.floor(Fraction(str(self.fraction)) * self.window.length)
