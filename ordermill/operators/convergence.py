"""Stall detection for iterative algorithms that may converge slowly."""

import math


class ConvergenceMonitor:
    """Raises if the error is NaN or has not reached a new minimum in ``patience`` consecutive iterations."""

    def __init__(self, name: str, patience: int = 25):
        self.what, self.patience = name, patience
        self.lowest, self.steps_since = math.inf, 0

    def note(self, error: float) -> None:
        """Record the error of an iteration that has not converged yet."""
        self.steps_since = 0 if error < self.lowest else self.steps_since + 1
        self.lowest = min(self.lowest, error)
        if self.steps_since >= self.patience or math.isnan(error):
            raise ArithmeticError(
                f"{self.what} stopped converging at an error of {self.lowest:.3g}"
            )
