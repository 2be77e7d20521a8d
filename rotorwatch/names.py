"""Names shared across tables, files and messages."""

from dataclasses import dataclass

# Header names in imported and exported CSV files. Tables use the lower-case forms.
ID_HEADER = "Turbine_ID"
LABEL_HEADER = "Maintenance_Label"

# Fallback for turbines that have no site in the asset registry.
DEFAULT_SITE = "Wind Farm"

# The fleet's standard sensors, in column order. These are the default columns when uploads are loaded into one table.
SENSORS = (
    "wind_speed",
    "rotor_rpm",
    "power_mw",
    "pitch_deg",
    "yaw_error_deg",
    "ambient_temp",
    "nacelle_temp",
    "oil_temp",
    "gear_bearing_temp",
    "stator_temp",
    "main_bearing_temp",
    "gear_vibration",
    "tower_vibration",
    "oil_pressure",
    "humidity",
    "grid_hz",
    "oil_debris",
    "restart_count",
)


@dataclass(frozen=True)
class Classifier:
    """A classifier's full name, the short name used in alerts, and its derived column names."""

    name: str
    short: str

    @property
    def key(self) -> str:
        return self.short.lower()

    @property
    def score_column(self) -> str:
        return f"prob_{self.key}"

    @property
    def trigger_column(self) -> str:
        return f"{self.key}_trigger"

    @property
    def threshold_column(self) -> str:
        return f"{self.key}_threshold_used"

    @property
    def policy_column(self) -> str:
        return f"{self.key}_policy"


@dataclass(frozen=True)
class Detector:
    """An anomaly detector's name and its derived column names."""

    name: str
    key: str

    @property
    def score_column(self) -> str:
        return f"{self.key}_score"

    @property
    def trigger_column(self) -> str:
        return f"{self.key}_trigger"


FOREST = Classifier("RandomForest", "RF")
BOOSTED = Classifier("GBDT", "GBDT")
CLASSIFIERS = (FOREST, BOOSTED)

ISOLATION = Detector("IsolationForest", "iso")
ONE_CLASS = Detector("OneClassSVM", "ocsvm")
DETECTORS = (ISOLATION, ONE_CLASS)
