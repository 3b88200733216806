"""Per-stage row counts, collected while a reconciliation computes its reports."""

from contextlib import suppress

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation

from tieout.notices import log


class StageMetrics:
    """Collects metrics through Spark observations, so they do not trigger additional jobs."""

    def __init__(self):
        self._observations: list[Observation] = []

    def counting(self, df: DataFrame, **metrics: Column) -> DataFrame:
        """Return `df` with the given aggregates attached as metrics observed on its first action."""
        self._observations.append(observation := Observation())
        return df.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )

    def report(self) -> dict[str, int]:
        """Log and return the metrics. Every observed DataFrame must already have been computed.

        Spark prunes the stages upstream of an empty stage, so their metrics are omitted.
        """
        totals = {}
        for observation in self._observations:
            with suppress(Py4JJavaError):
                totals |= {name: value or 0 for name, value in observation.get.items()}
        log.info(
            "Rows by stage: %s", ", ".join(f"{name}={n}" for name, n in totals.items())
        )
        return totals
