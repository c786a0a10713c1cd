"""Performance-level classification, player-profile clustering and their evaluation metrics."""
