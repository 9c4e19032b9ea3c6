"""Models that predict download failure risk and duration."""
