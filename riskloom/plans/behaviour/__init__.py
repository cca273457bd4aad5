"""Additional borrowing behaviour features: segments, per-loan aggregates, long-format shares and total exposure."""
