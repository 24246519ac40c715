"""Market comparisons: rollups, affordability, health, price indexes and similarity."""
