"""Thresholds, zones and labels.

The product uses five separate rule sets that deliberately disagree with one
another (the comfort label, the airing-duration label, the dashboard colour
bands, the alert rules and the chart guide lines).  They are kept apart here
as frozen dataclasses; every operator takes its rule set as a parameter with
these values as the default.
"""

from __future__ import annotations

from dataclasses import dataclass

#: Wall-clock zone of the deployed rooms; stored readings and exports use it.
LOCAL_ZONE = "Europe/Berlin"

#: The five metrics, in the order the dashboard lists them.
METRICS = ("co2", "temperature", "humidity", "tvoc", "ambient_temp")

#: Metrics delivered by each device kind.
KIND_METRICS = {
    "climate": ("co2", "temperature", "humidity"),
    "tvoc": ("tvoc",),
    "outdoor": ("ambient_temp",),
}

#: Decision labels shown on the outcome pages (open the window / close it).
DECISION_OPEN = "Fenster öffnen"
DECISION_CLOSE = "Fenster schließen"

#: Advice labels of the dashboard.
ADVICE_OPEN = "open"
ADVICE_KEEP_CLOSED = "keep closed"


#: The instant that reports on the current state show unless told otherwise (UTC).
AS_OF = "2024-04-02 09:25:00"


@dataclass(frozen=True)
class ComfortRule:
    """Inclusive comfort ranges; a row outside any of them should be aired (label 1)."""

    co2_max: float = 1000.0
    temperature_min: float = 15.0
    temperature_max: float = 22.0
    humidity_min: float = 35.0
    humidity_max: float = 65.0
    tvoc_max: float = 400.0
    ambient_min: float = 5.0
    ambient_max: float = 25.0


@dataclass(frozen=True)
class DurationRule:
    """Suggested airing minutes: (co2 - 1000) / 45 above 1000 ppm, plus
    temperature - 21 * 1.05 when the temperature is above 21 °C."""

    co2_start: float = 1000.0
    co2_ppm_per_minute: float = 45.0
    temperature_start: float = 21.0
    temperature_factor: float = 1.05


@dataclass(frozen=True)
class Band:
    low: float
    high: float


@dataclass(frozen=True)
class StatusBands:
    """Dashboard colour bands: green below ``low``, yellow up to ``high``, red above."""

    co2: Band = Band(800.0, 1000.0)
    temperature: Band = Band(20.0, 21.0)
    humidity: Band = Band(50.0, 60.0)
    tvoc: Band = Band(400.0, 500.0)
    ambient_temp: Band = Band(22.0, 23.0)

    def for_metric(self, metric: str) -> Band:
        return getattr(self, metric)


@dataclass(frozen=True)
class AiringSpec:
    """An airing shows where CO2 above ``stale`` loses half its excess over the ``outdoor`` level within ``minutes``."""

    outdoor: float = 420.0
    stale: float = 800.0
    minutes: int = 20


@dataclass(frozen=True)
class LessonSpec:
    """When CO2 rises in a class room, and how fast: lessons on weekdays, in minutes of the local day."""

    limit: float = 1000.0
    rise_per_minute: float = 25.0
    first_minute: int = 8 * 60
    last_minute: int = 14 * 60
    horizon: int = 60
    #: What a sensor reports when it fails.
    error_value: float = 65535.0


@dataclass(frozen=True)
class AlertRule:
    name: str
    metric: str
    above: float


#: Independent, strict alert rules of the dashboard.
DEFAULT_ALERTS = (
    AlertRule("temperature_above_25", "temperature", 25.0),
    AlertRule("co2_above_1500", "co2", 1500.0),
    AlertRule("co2_above_2000", "co2", 2000.0),
)


@dataclass(frozen=True)
class ChartGuides:
    """Constant guide lines drawn on the charts (low, high)."""

    co2: Band = Band(500.0, 1000.0)
    temperature: Band = Band(19.0, 21.0)
    humidity: Band = Band(30.0, 60.0)
    tvoc: Band = Band(200.0, 500.0)
    ambient_temp: Band = Band(15.0, 25.0)


@dataclass(frozen=True)
class OutlierBounds:
    """Plausible outdoor temperatures; values outside become the room median."""

    low: float = 0.0
    high: float = 31.2


@dataclass(frozen=True)
class TickSpec:
    """Live scoring cadence: a tick every ``step_minutes`` within each clock hour."""

    step_minutes: int = 10
    ticks_per_hour: int = 6
    tvoc_default: float = 100.0


@dataclass(frozen=True)
class OutcomeSpec:
    """Before/after horizon of the 'follow the advice' measurement."""

    before_minutes: int = 1
    after_offset_minutes: int = 5
    after_skip_minutes: int = 4
    wait_limit_minutes: int = 10


@dataclass(frozen=True)
class ModelSpec:
    """Hyper-parameters of the three models."""

    lr_features: tuple = ("co2", "temperature", "humidity", "tvoc", "ambient_temp",
                          "hour", "day_of_week", "month")
    duration_features: tuple = ("co2", "temperature")
    forest_features: tuple = ("co2", "temperature", "ambient_temp", "humidity", "tvoc")
    classifier_test_share: float = 0.3
    classifier_seed: int = 42
    duration_test_share: float = 0.3
    duration_seed: int = 20
    duration_trees: int = 20
    forest_test_share: float = 0.2
    forest_seed: int = 42
    forest_trees: int = 100
    smote_neighbours: int = 5
    smote_seed: int = 42
