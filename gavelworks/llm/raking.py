"""Iterative proportional fitting (Deming and Stephan, 1940) of a table of token counts.

The table has one row per ``cell``, with its ``tokens`` and, for each axis ``i``, its ``level_i``
and that level's target token count ``goal_i``. Each step scales all cells of a level to match the
target. A cell's rate is the product of its scaling factors, capped at a maximum rate, so the other
cells in a level absorb the shortfall of a capped cell.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavelworks.llm.lookups import materialise_and_count
from gavelworks.operators.joins import lookup_join
from gavelworks.sources import files

log = logging.getLogger(__name__)

# Keeps the factors of capped cells finite when the targets conflict.
_MAX_FACTOR = 1e12


@dataclass(frozen=True)
class Raking:
    """Iterates over the axes until every level's relative error is within ``tolerance``.

    Tables with up to ``local_cells`` cells are fitted in memory; larger ones run the same steps as
    joins. If the targets are infeasible, fitting stops after ``max_sweeps`` and logs a warning.
    """

    tolerance: float = 1e-3
    max_sweeps: int = 100
    local_cells: int = 100_000

    def rates(self, table: DataFrame, num_axes: int, max_rate: float) -> DataFrame:
        """Return the fitted ``rate`` per ``cell``, with a broadcast hint if the table is small."""
        table, num_cells = materialise_and_count(table)
        fit = self._in_memory if num_cells <= self.local_cells else self._by_joins
        rates, max_error = fit(table, num_axes, max_rate)
        if max_error > self.tolerance:
            log.warning(
                "the target weights could only be met to within %.2f %%",
                100 * max_error,
            )
        return rates

    def _in_memory(
        self, table: DataFrame, num_axes: int, max_rate: float
    ) -> tuple[DataFrame, float]:
        cells = table.toArrow().sort_by("cell")
        tokens = cells["tokens"].to_numpy()
        factors = np.ones(len(cells))
        levels = [
            np.unique(cells[f"level_{axis}"], return_inverse=True)[1]
            for axis in range(num_axes)
        ]
        for _ in range(self.max_sweeps):
            max_error = 0.0
            for axis, level in enumerate(levels):
                marginals = np.bincount(level, tokens * np.minimum(factors, max_rate))[
                    level
                ]
                targets = cells[f"goal_{axis}"].to_numpy()
                ratios = np.divide(
                    targets, marginals, out=np.ones(len(cells)), where=marginals > 0
                )
                factors = np.minimum(factors * ratios, _MAX_FACTOR)
                max_error = max(max_error, np.abs(ratios - 1).max(initial=0))
            if max_error <= self.tolerance:
                break
        rates = pa.table({"cell": cells["cell"], "rate": np.minimum(factors, max_rate)})
        return F.broadcast(table.sparkSession.createDataFrame(rates)), max_error

    def _by_joins(
        self, table: DataFrame, num_axes: int, max_rate: float
    ) -> tuple[DataFrame, float]:
        """Fit with joins, writing out each step; checkpoints would square the plan size estimate."""
        spark, previous_folder = table.sparkSession, None
        rate = F.least("factor", F.lit(float(max_rate)))
        table = table.withColumn("factor", F.lit(1.0))
        for _ in range(self.max_sweeps):
            table = table.withColumn("miss", F.lit(0.0))
            for axis in range(num_axes):
                level_col = f"level_{axis}"
                marginals = table.groupBy(level_col).agg(
                    F.sum(F.col("tokens") * rate).alias("drawn")
                )
                ratio = F.coalesce(F.try_divide(f"goal_{axis}", "drawn"), F.lit(1.0))
                scaled = lookup_join(table, marginals, [level_col]).withColumns(
                    {
                        "factor": F.least(F.col("factor") * ratio, F.lit(_MAX_FACTOR)),
                        "miss": F.greatest("miss", F.abs(ratio - 1)),
                    }
                )
                folder = files.create_unique_folder(
                    spark, files.new_job_folder(spark, "raking")
                )
                scaled.select(*table.columns).write.parquet(f"{folder}/cells")
                table = spark.read.schema(table.schema).parquet(f"{folder}/cells")
                if previous_folder:
                    files.remove_if_owned(spark, previous_folder)
                previous_folder = folder
            if (max_error := table.agg(F.max("miss")).first()[0]) <= self.tolerance:
                break
        return table.select("cell", rate.alias("rate")), max_error
