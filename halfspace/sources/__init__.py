"""Sources and sinks for data and models: tables, CSV files, synthetic data and persisted state."""
