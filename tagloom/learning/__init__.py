"""Training, tuning and applying one linear classifier per label."""
