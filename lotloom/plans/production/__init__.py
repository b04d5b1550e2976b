"""Production reports: scrap and material consumption of completed operations."""
