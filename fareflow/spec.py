"""Column roles of the fare record.

Every job names its columns through :data:`FARES`, so the operators stay
schema-generic and only this module knows the flight record.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class FareSpec:
    key: str = "row_id"
    # Category columns in export (CSV) order.
    categorical: tuple[str, ...] = (
        "airline",
        "flight",
        "source_city",
        "departure_time",
        "stops",
        "arrival_time",
        "destination_city",
        "class",
    )
    numeric: tuple[str, ...] = ("duration", "days_left")
    target: str = "price"
    # Silver keeps rows where these are present.
    required: tuple[str, ...] = ("days_left", "destination_city", "flight")
    # Order of the gold feature vector: class comes before destination_city.
    vector_order: tuple[str, ...] = (
        "airline",
        "flight",
        "source_city",
        "departure_time",
        "stops",
        "arrival_time",
        "class",
        "destination_city",
    )
    # Key name of the row id in JSON messages (pandas' name for a blank header).
    message_id_key: str = "Unnamed: 0"
    seed: int = 42
    train_fraction: float = 0.75
    extra: dict = field(default_factory=dict, compare=False)

    @property
    def columns(self) -> tuple[str, ...]:
        """The 12 columns of a typed fare row."""
        return (self.key, *self.categorical, *self.numeric, self.target)

    @property
    def model_columns(self) -> tuple[str, ...]:
        """The 11 columns a model sees (everything but the id)."""
        return (*self.categorical, *self.numeric, self.target)


FARES = FareSpec()

# Typed fare export schema (Spark DDL).
FARE_SCHEMA_DDL = (
    "row_id BIGINT, airline STRING, flight STRING, source_city STRING, "
    "departure_time STRING, stops STRING, arrival_time STRING, "
    "destination_city STRING, class STRING, duration DOUBLE, days_left INT, price INT"
)
