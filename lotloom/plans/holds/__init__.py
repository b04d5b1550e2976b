"""Quality hold reports: hold durations, backlog and lots received while on hold."""
