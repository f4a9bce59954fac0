"""Per-user behavioural features from activity logs, and a stacked classifier that ranks users."""

__version__ = "0.1.0"
