"""Write all diagnostics for a reconciliation, whether its source is extract rows or workbooks."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from tieout.analysis import diagnostics
from tieout.plans.reconciliation import Reconciliation
from tieout.session import run_concurrently
from tieout.storage.commits import CommitLog
from tieout.storage.scratch import write_table


def save_diagnostics(
    reconciliation: Reconciliation, folders: DataFrame, output_dir: str, run_date: date
) -> dict[str, DataFrame]:
    """Write each diagnostic table under `<output_dir>/diagnostics`, and return them by name."""
    builders = {
        "stage_funnel": partial(diagnostics.stage_funnel, reconciliation, folders),
        "join_coverage": partial(diagnostics.join_coverage, reconciliation, folders),
        "block_code_health": partial(
            diagnostics.block_code_health, reconciliation, folders
        ),
        "check_value_counts": partial(diagnostics.check_value_counts, reconciliation),
        "unmatched_samples": partial(diagnostics.unmatched_samples, reconciliation),
        "orphan_trace": partial(diagnostics.orphan_trace, reconciliation),
    }
    spark = folders.sparkSession
    with CommitLog(
        spark, f"{output_dir}/diagnostics/run_date={run_date}"
    ).write() as path:

        def save_table(name: str, build: Callable[[], DataFrame]) -> DataFrame:
            return write_table(build(), f"{path}/{name}")

        saved_dfs = run_concurrently(
            spark, *(partial(save_table, *item) for item in builders.items())
        )
    return dict(zip(builders, saved_dfs))
