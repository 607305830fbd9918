"""Log the evaluation metrics of a training run and select its best checkpoints."""

import json
import time
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from typing import Any

from sentifold.sources import filesystem
from sentifold.sources.outputs import Output

# Metrics used to select the best checkpoints.
METRICS = ("accuracy", "loss")

Record = dict[str, Any]


@dataclass
class TrainingHistory:
    """One record per fold and checkpoint, with ``val_loss`` and ``val_accuracy``.

    ``counter`` is the name of the field that holds the checkpoint number.
    """

    counter: str
    records: list[Record] = field(default_factory=list)

    def add(self, checkpoint: int, results: Iterable[Record]) -> None:
        """Record each fold's results for a checkpoint, with a timestamp."""
        self.records += [
            {self.counter: checkpoint, **result, "time": time.time()}
            for result in results
        ]

    def by_fold(self) -> dict[int, list[Record]]:
        """Group the records by fold, oldest first."""
        folds = sorted({record["fold"] for record in self.records})
        return {
            fold: [record for record in self.records if record["fold"] == fold]
            for fold in folds
        }

    def best(self) -> dict[tuple[int, str], int]:
        """Return the earliest checkpoint with the best validation value for each (fold, 'accuracy' or 'loss')."""
        best = {}
        for fold, records in self.by_fold().items():
            if evaluated := [
                record for record in records if record["val_loss"] is not None
            ]:
                best[fold, "accuracy"] = max(
                    evaluated, key=lambda record: record["val_accuracy"]
                )[self.counter]
                best[fold, "loss"] = min(
                    evaluated, key=lambda record: record["val_loss"]
                )[self.counter]
        return best

    def marked(self) -> list[Record]:
        """Return the records with ``best_accuracy`` and ``best_loss`` flags for the checkpoints from :meth:`best`."""
        best = self.best()

        def get_best_flags(record: Record) -> Record:
            return {
                f"best_{m}": best.get((record["fold"], m)) == record[self.counter]
                for m in METRICS
            }

        return [record | get_best_flags(record) for record in self.records]

    def publish(self, output: Output, arguments: Mapping[str, Any]) -> None:
        """Write one JSON Lines log per fold: the arguments first, then the records."""

        def write_logs(path: str) -> None:
            for fold, records in self.by_fold().items():
                lines = [
                    json.dumps(record) + "\n"
                    for record in [{"fold": fold, **arguments}, *records]
                ]
                filesystem.create_text(
                    output.spark, f"{path}/fold_{fold}.jsonl", "".join(lines)
                )

        output.publish(write_logs)
