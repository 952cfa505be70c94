"""Sources: export tables, whole CSV texts and CSV files, typed into entries."""
