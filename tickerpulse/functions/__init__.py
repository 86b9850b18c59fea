"""Column -> Column building blocks: text cleaning, time handling, JSON."""
