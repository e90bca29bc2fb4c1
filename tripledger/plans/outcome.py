"""Status and metrics returned by load jobs."""

import logging
from dataclasses import dataclass
from enum import StrEnum

log = logging.getLogger(__name__)


class LoadStatus(StrEnum):
    """Whether a load ran or was skipped because it had no input."""

    LOADED = "loaded"
    SKIPPED = "skipped"


@dataclass(frozen=True)
class LoadReport:
    """Metrics for a single load.

    Counts come from separate aggregations because metrics observed during a write double-count tasks that are
    rerun after an executor is lost.

    Attributes:
        status: 'skipped' if there was no input, in which case the target is unchanged.
        first_load: True if the target did not exist before the load.
        batch_rows: number of incoming rows, after any sampling.
        unfit_rows: number of incoming rows rejected because they do not fit the target's column types.
        unfit_stored_rows: number of existing rows rejected for the same reason, from a table with wider types.
        damaged_lines: number of CSV lines that could not be parsed into rows.
        reordered_files: CSV files whose header lists the columns in a different order. Unless they were read by
            header name, their values were mapped to the wrong columns.
    """

    status: LoadStatus
    first_load: bool = False
    batch_rows: int = 0
    unfit_rows: int = 0
    unfit_stored_rows: int = 0
    damaged_lines: int = 0
    reordered_files: tuple[str, ...] = ()

    @property
    def fit_rows(self) -> int:
        """Number of incoming rows passed to the merge."""
        return self.batch_rows - self.unfit_rows

    def logged(self, job: str) -> "LoadReport":
        """Log the report and return it."""
        has_issues = (
            self.unfit_rows
            or self.unfit_stored_rows
            or self.damaged_lines
            or self.reordered_files
        )
        is_clean = self.status is LoadStatus.LOADED and not has_issues
        metrics = ", ".join(
            f"{name}={value}"
            for name, value in {**vars(self), "fit_rows": self.fit_rows}.items()
        )
        log.log(logging.INFO if is_clean else logging.WARNING, "%s: %s", job, metrics)
        return self
