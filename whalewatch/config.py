"""Defaults shared by the jobs.

These are the workload settings of the customer-value jobs: a three-week
observation window after signup, a 180-day value horizon, value thresholds
of 5 and 50 EUR, 3,000 users per signup-week cohort in training, 20 kept
features and 50-tree forests.
"""

from dataclasses import dataclass

WINDOW_DAYS = 21
HORIZON_DAYS = 180
MEDIUM_VALUE = 5.0
HIGH_VALUE = 50.0
COHORT_CAP = 3000
N_FEATURES = 20
N_TREES = 50
MAX_DEPTH = 10
SEED = 0
TEST_SHARE = 0.3
NUDGE_REVENUE = 25.0
NUDGE_COST = 5.0

BINARY = "binary classification"
MULTICLASS = "multiclass classification"
REGRESSION = "regression"
PROBLEM_TYPES = (BINARY, MULTICLASS, REGRESSION)

# Class names by class id.
BINARY_CLASS_NAMES = ("non_whale", "whale")
MULTICLASS_NAMES = ("low", "medium", "high")

TOPIC_TYPE = "clv_prediction"
MODEL_TYPE = "randomforest"

# Event types the app emits, after trimming and lower-casing.
EVENT_TYPES = (
    "signup", "kyc_passed", "login", "view_instrument", "trade_open",
    "trade_close", "deposit", "withdrawal", "nudge_shown", "nudge_clicked",
    "error",
)

# The key events whose first occurrence becomes a time-to-event feature.
TIME_TO_EVENTS = (
    ("secs_to_kyc", "kyc_passed"),
    ("secs_to_deposit", "deposit"),
    ("secs_to_trade", "trade_open"),
    ("secs_to_nudge_click", "nudge_clicked"),
)


@dataclass(frozen=True)
class Range:
    """An inclusive range of signup dates, as ISO strings."""

    start: str
    end: str

    @property
    def label(self) -> str:
        return f"{self.start}-{self.end}"


def check_problem_type(problem_type: str) -> str:
    if problem_type not in PROBLEM_TYPES:
        raise ValueError(
            f"unknown problem type {problem_type!r}; expected one of {PROBLEM_TYPES}"
        )
    return problem_type
