"""Reports that aggregate, compare and break down metrics across sites."""
