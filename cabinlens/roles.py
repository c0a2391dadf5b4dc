"""Column roles of a survey response table.

Every operator in the package takes its column names from a :class:`SurveyRoles`
object instead of hard-coding them, so the same jobs run on any response table
once its key, target, categories, ratings and continuous columns are named.
:data:`SURVEY` is the preset for the flight passenger survey tables.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class SurveyRoles:
    """Names the role of each column of a response table."""

    key: str
    target: str
    positive: str
    negative: str
    categories: tuple[str, ...]
    ratings: tuple[str, ...]
    continuous: tuple[str, ...]
    # Order of the predictor fields in a scoring request or upload.
    predictors: tuple[str, ...] = field(default=())

    @property
    def numeric(self) -> tuple[str, ...]:
        """The numeric model inputs: first two continuous, the ratings, then the delays."""
        head, tail = self.continuous[:2], self.continuous[2:]
        return head + self.ratings + tail

    def role_of(self, column: str) -> str:
        if column == self.key:
            return "key"
        if column == self.target:
            return "target"
        if column in self.continuous:
            return "continuous"
        if column in self.categories:
            return "category"
        if column in self.ratings:
            return "rating"
        return "other"


# The four profile categories, as named in the survey tables.
CATEGORIES = ("gender", "customer_type", "travel_type", "travel_class")

# The fourteen service ratings, in table order.
RATINGS = (
    "wifi",
    "time_convenient",
    "online_booking",
    "gate_location",
    "food_drink",
    "online_boarding",
    "seat_comfort",
    "entertainment",
    "onboard_service",
    "leg_room",
    "baggage",
    "checkin",
    "inflight_service",
    "cleanliness",
)

# The continuous columns: age and distance come before the ratings, the delays after.
CONTINUOUS = ("age", "flight_distance", "departure_delay", "arrival_delay")

# The 22 predictors of a scoring request, in form order.
PREDICTORS = (
    "gender",
    "customer_type",
    "age",
    "travel_type",
    "travel_class",
    "flight_distance",
    *RATINGS,
    "departure_delay",
    "arrival_delay",
)

SURVEY = SurveyRoles(
    key="id",
    target="satisfaction",
    positive="satisfied",
    negative="neutral or dissatisfied",
    categories=CATEGORIES,
    ratings=RATINGS,
    continuous=CONTINUOUS,
    predictors=PREDICTORS,
)

# Class names shown to a user for the predicted label 1.0 and 0.0.
POSITIVE_NAME = "Satisfied"
NEGATIVE_NAME = "Neutral or Dissatisfied"

# Form limits: the allowed category values and the inclusive numeric ranges.
ALLOWED_VALUES = {
    "gender": ("Female", "Male"),
    "customer_type": ("Loyal Customer", "disloyal Customer"),
    "travel_type": ("Business travel", "Personal Travel"),
    "travel_class": ("Eco", "Eco Plus", "Business"),
}
NUMERIC_RANGES = {
    "age": (1, 120),
    "flight_distance": (1, 6000),
    **{name: (0, 5) for name in RATINGS},
    "departure_delay": (0, 2000),
    "arrival_delay": (0, 2000),
}
# Predictors that may be missing without making a request invalid.
NULLABLE = ("arrival_delay",)
