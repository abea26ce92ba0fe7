"""Early stopping on a validation error."""

import math
from dataclasses import dataclass, field


@dataclass
class EarlyStopping:
    """Track the error per step and stop after `patience` steps without improvement or `limit` steps in total."""

    limit: int
    patience: int
    errors: list[float] = field(default_factory=list)
    best_step: int = 0

    @property
    def steps_due(self) -> int:
        """Number of steps remaining if the error does not improve."""
        return min(self.limit, self.best_step + self.patience) - len(self.errors)

    @property
    def done(self) -> bool:
        """Whether training should stop."""
        return self.steps_due <= 0

    def record(self, error: float) -> bool:
        """Record the error of the next step (1-based) and return whether it is the lowest so far."""
        is_best = error < min(self.errors, default=math.inf)
        self.errors.append(float(error))
        if is_best:
            self.best_step = len(self.errors)
        return is_best
