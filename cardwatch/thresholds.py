"""Configurable thresholds for the ten fraud rules."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Thresholds:
    """Alarm thresholds for each rule. Amounts are in PLN and speeds in km/h.

    The last five fields size the per-card and per-user state, so a stream must be resumed
    with the values it was started with. The other fields may change at any restart.
    """

    negative_below: float = 0.0
    very_high_value: float = 10_000.0
    exhausted_limit: float = 0.001
    rapid_seconds: float = 10.0
    pin_value: float = 100.0
    pin_seconds: float = 300.0
    low_count: int = 5
    travel_kmh: float = 900.0
    average_factor: float = 10.0
    dormant_seconds: float = 2_592_000.0
    burst_seconds: float = 3_600.0
    burst_count: int = 2
    multi_card_kmh: float = 900.0

    block_size: int = 10
    window_size: int = 20
    window_step: int = 10
    times_per_card: int = 5
    payments_per_user: int = 5

    def __post_init__(self) -> None:
        if min(self.block_size, self.window_size, self.times_per_card) < 2:
            raise ValueError(
                "block_size, window_size and times_per_card must be at least 2"
            )
        if min(self.window_step, self.payments_per_user) < 1:
            raise ValueError("window_step and payments_per_user must be at least 1")


DEFAULT_THRESHOLDS = Thresholds()
