"""Data quality controls for the sources, the staged relations, the fact table and the tie-out."""
