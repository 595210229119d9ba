"""End-to-end jobs. Each has one entry point that turns raw input into models, reports and output tables."""
