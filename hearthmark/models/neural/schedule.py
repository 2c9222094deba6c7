"""Learning rate scheduling and early stopping."""

from collections.abc import Sequence
from dataclasses import dataclass


@dataclass(frozen=True)
class Schedule:
    """Early stopping and learning rate reduction on plateau, based on validation loss.

    An epoch counts as an improvement if its loss is the lowest so far. Training stops after
    `max_epochs`, or after `patience` consecutive epochs without improvement. The learning rate is
    halved whenever `halving_patience` epochs have passed since the last improvement or halving.
    """

    max_epochs: int
    patience: int
    halving_patience: int | None = None
    initial_rate: float = 1e-3
    min_rate: float = 1e-6

    def is_finished(self, losses: Sequence[float]) -> bool:
        return (
            len(losses) >= self.max_epochs
            or len(losses) - best_epoch(losses) >= self.patience
        )

    def next_rate(self, losses: Sequence[float]) -> float:
        lr = self.initial_rate
        best_loss = float("inf")
        plateau_epochs = 0
        for loss in losses:
            plateau_epochs = 0 if loss < best_loss else plateau_epochs + 1
            best_loss = min(best_loss, loss)
            if plateau_epochs == self.halving_patience:
                lr, plateau_epochs = max(lr / 2, self.min_rate), 0
        return lr


def best_epoch(losses: Sequence[float]) -> int:
    """Return the first epoch (1-based) with the lowest loss, or 0 if `losses` is empty."""
    return 1 + min(range(len(losses)), key=losses.__getitem__, default=-1)
