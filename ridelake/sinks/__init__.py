"""Table writers, layouts and table maintenance."""
