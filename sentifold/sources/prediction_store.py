"""The current predictions table, maintained by sequentially upserting batches from any set of models."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, now

from sentifold.operators import predictions
from sentifold.runtime import run_in_parallel
from sentifold.settings import PREDICTION_FILE_KEY
from sentifold.sources.outputs import ALL_SCOPES, Output, in_scopes


@dataclass(frozen=True)
class PredictionStore:
    """``current`` and ``unusable_predictions`` in a folder.

    ``current`` is partitioned by model, split and fold, and a merge rewrites only the partitions that it touches.
    """

    output: Output

    def exists(self) -> bool:
        """Return whether any batch has been merged."""
        return (self.output / "current").exists()

    def read(self) -> DataFrame:
        """Read the current predictions as (model, split, fold, review_id, probability, written_at)."""
        return (self.output / "current").read()

    def merge(self, batch_df: DataFrame, models: Sequence[str]) -> None:
        """Upsert the latest valid value of each prediction and quarantine invalid rows with a rejection reason."""
        quarantine, invalid_df = (
            self.output / "unusable_predictions",
            predictions.unusable(batch_df, models),
        )
        if quarantine.exists():
            invalid_df = invalid_df.unionByName(quarantine.read())
        valid_df = predictions.usable(batch_df, models)
        run_in_parallel(
            self.output.spark,
            [
                lambda: self._add(valid_df, models),
                lambda: quarantine.write(invalid_df.distinct()),
            ],
        )

    def overrule(self, scores_df: DataFrame, model: str) -> None:
        """Upsert a model's new, materialized (split, fold, review_id, probability), ignoring existing timestamps."""
        updates_df = scores_df.select(
            lit(model).alias("model"),
            "split",
            "fold",
            "review_id",
            "probability",
            now().alias("written_at"),
        )
        self._add(predictions.usable(updates_df, [model]), [model], overrule=True)

    def _add(
        self, valid_df: DataFrame, models: Sequence[str], overrule: bool = False
    ) -> None:
        candidates_df = valid_df
        affected_scopes = ALL_SCOPES
        if self.exists():
            partitions = valid_df.select(*PREDICTION_FILE_KEY).distinct().collect()
            affected_scopes = [
                {column: [partition[column]] for column in PREDICTION_FILE_KEY}
                for partition in partitions
            ]
            existing_df = self.read().filter(in_scopes(affected_scopes))
            retained_df = (
                existing_df.join(
                    valid_df, [*PREDICTION_FILE_KEY, "review_id"], "left_anti"
                )
                if overrule
                else existing_df
            )
            candidates_df = valid_df.unionByName(retained_df)
        (self.output / "current").write(
            predictions.get_latest_predictions(candidates_df, models),
            PREDICTION_FILE_KEY,
            replaces=affected_scopes,
        )
