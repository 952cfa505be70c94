"""Column-level expressions: cell typing, labels and phase recoding."""
