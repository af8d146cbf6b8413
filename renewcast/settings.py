"""Run dates and configuration parameters.

Nothing in the library reads the wall clock or an unseeded random source, so runs are
reproducible.
"""

from dataclasses import dataclass
from datetime import date, datetime, time


def midnight(day: date) -> datetime:
    return datetime.combine(day, time.min)


@dataclass(frozen=True)
class RunDates:
    """The reference timestamps for a run, all timezone-naive.

    ``train_start`` and ``train_end`` are inclusive bounds on the start dates of the training
    subscriptions. ``as_of`` is the scoring date. ``now`` is the execution time, which is later
    than ``as_of`` for a backdated report.
    """

    train_start: datetime
    train_end: datetime
    as_of: datetime
    now: datetime

    @property
    def today(self) -> datetime:
        return midnight(self.now)

    @property
    def month_to_date(self) -> tuple[date, date]:
        """The first day of the scoring month and the scoring date."""
        return self.as_of.date().replace(day=1), self.as_of.date()

    def training_month(self, months_back: int) -> datetime:
        """Return the start of the month ``months_back`` months before the last training month."""
        year, month = divmod(
            self.train_end.year * 12 + self.train_end.month - 1 - months_back, 12
        )
        return datetime(year, month + 1, 1)


@dataclass(frozen=True)
class CohortRules:
    """Plan filter and labelling rules for a cohort.

    A period is labelled as cancelled if the next period is cancelled less than ``lookahead_days``
    after it ends.
    """

    plan_ids: tuple[int, ...]
    lookahead_days: int


@dataclass(frozen=True)
class ModelSettings:
    """Boosted tree hyperparameters. ``seed`` also controls class balancing and the data split."""

    trees: int = 100
    max_depth: int = 6
    learning_rate: float = 0.3
    seed: int = 7


@dataclass(frozen=True)
class OutreachRules:
    """Outreach limits. ``rest_days`` is the cooldown after a contact. ``control_share`` is the
    fraction of users held out as a control group, which is stable across days for a ``seed``.
    """

    rest_days: int = 11
    control_share: float = 0.1
    seed: int = 7


TRAINING_RULES = CohortRules(plan_ids=(2, 6), lookahead_days=10)
SCORING_RULES = CohortRules(plan_ids=(2,), lookahead_days=5)

# Business thresholds, in days unless the name says otherwise.
LAPSE_DAYS = 11
PAUSE_DAYS = 32
EARLY_CANCEL_DAYS = 4
WARNING_DAYS = 10
OUTREACH_DAYS = (5, 15)
NEW_AFTER_GAP_MONTHS = 2
ON_TIME_MINUTES = 15

# Defaults for the predefined queries. Jobs always take their dates as arguments.
QUERY_DATES = RunDates(
    train_start=datetime(2023, 1, 1),
    train_end=datetime(2024, 5, 15),
    as_of=datetime(2024, 6, 30),
    now=datetime(2024, 6, 30),
)
QUERY_REGION = "home"
QUERY_RUN_ID = "scheduled__2024-06-30T15:00:00+00:00"
