"""The factory's batch jobs and reports, one package per business domain."""
