"""Jobs that load each warehouse layer. All are safe to rerun after a failure."""
