"""Business constants and time-based train/validation splits."""

from dataclasses import dataclass

from pyspark.sql import Column

SEED = 42
SCHEMA_VERSION = "2.0"
BLOCKBUSTER_THRESHOLD_USD = 400_000_000.0
INTERVAL_COVERAGE = 0.9
MINIMUM_RECALL = 0.8


@dataclass(frozen=True)
class Split:
    """Train on years through ``train_end``, validate on later years through ``validation_end``."""

    name: str
    train_end: int
    validation_end: int

    @property
    def validation_years(self) -> str:
        return f"{self.train_end + 1}-{self.validation_end}"

    def trains_on(self, year: Column) -> Column:
        return year <= self.train_end

    def validates_on(self, year: Column) -> Column:
        return year.between(self.train_end + 1, self.validation_end)


ROLLING_FOLDS = (
    Split("early", 2015, 2017),
    Split("middle", 2017, 2019),
    Split("recent", 2019, 2021),
)
HOLDOUT = Split("holdout", 2021, 2024)
ALL_SPLITS = (*ROLLING_FOLDS, HOLDOUT)
