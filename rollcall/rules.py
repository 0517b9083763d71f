"""Business rules for building the gold tables."""

import re
from dataclasses import dataclass

from rollcall.functions.labels import PRESERVED_LABELS

ELECTRONIC = "ELECTRONIC"


@dataclass(frozen=True)
class Rules:
    """Configuration for filtering votings, cleaning labels and determining strict party lines.

    :param kind: only votings of exactly this kind are analysed.
    :param threshold: a club has a strict party line when its rounded cohesion is above this percentage.
    :param kept_labels: labels preserved during cleaning; all others become OTHER. Add PRESENT to populate
        ``present_count`` and ``n_present_no_vote``, which are otherwise 0.
    """

    kind: str = ELECTRONIC
    threshold: float = 70.0
    kept_labels: tuple[str, ...] = PRESERVED_LABELS

    def __str__(self) -> str:
        return f"kind {self.kind}, threshold {float(self.threshold)}, labels {'/'.join(sorted(self.kept_labels))}"

    @classmethod
    def from_text(cls, text: str) -> "Rules":
        """Parse rules from the format produced by ``str(rules)``."""
        kind, threshold, labels = re.fullmatch(
            r"kind (.*), threshold (\S+), labels (.*)", text, re.DOTALL
        ).groups()
        return cls(kind, float(threshold), tuple(labels.split("/")))


DEFAULT_RULES = Rules()
